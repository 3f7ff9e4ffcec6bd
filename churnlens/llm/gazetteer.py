"""Lists of known words by which personal data is recognised, in English, German, French and Spanish."""

GIVEN_NAMES = """
James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica Thomas Sarah
Charles Karen Christopher Lisa Daniel Nancy Matthew Betty Anthony Sandra Mark Margaret Donald Ashley Steven Kimberly Andrew Emily
Paul Donna Joshua Michelle Kenneth Carol Kevin Amanda Brian Melissa George Deborah Timothy Stephanie Edward Rebecca Jason Laura
Jeffrey Helen Ryan Sharon Jacob Cynthia Nicholas Kathleen Eric Amy Jonathan Angela Stephen Anna Larry Ruth Justin Emma Scott Olivia
Peter Hans Klaus Jürgen Wolfgang Stefan Andreas Uwe Dieter Heinz Werner Ursula Monika Petra Sabine Renate Heike Claudia Katrin Julia
Lukas Jonas Felix Leon Jean Pierre Michel Philippe Alain Nicolas Christophe François Jacques Marie Nathalie Isabelle Sylvie Catherine
Camille Chloé Léa Louis Antoine Julien José Antonio Juan Manuel Francisco Luis Javier Carlos Miguel Pedro Alejandro María Carmen Ana
Isabel Dolores Pilar Teresa Lucía Sofía Elena Marta Ali Mohammed Ahmed Fatima Wei Li Priya Raj Ivan Olga Maria Alice Bob Jane
""".split()

FAMILY_NAMES = """
Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Martin Lee Thompson White Harris Clark Lewis
Robinson Walker Young Allen King Wright Hill Green Adams Baker Nelson Campbell Mitchell Roberts Carter Phillips Evans Turner Parker
Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann Koch Bauer Richter Klein Wolf Schröder Neumann Schwarz
Bernard Dubois Durand Moreau Laurent Simon Lefebvre Leroy Roux Fournier Girard Bonnet Dupont Lambert Petit García González Rodríguez
Fernández López Martínez Sánchez Pérez Gómez Jiménez Ruiz Hernández Díaz Moreno Álvarez Muñoz Romero Alonso Torres Doe Khan Singh
Patel Chen Wang Nguyen Kim Ivanov
""".split()

STREET_WORDS = """
Street St Avenue Ave Road Rd Lane Ln Drive Dr Boulevard Blvd Court Ct Square Sq Terrace Highway Hwy Parkway Way Close Crescent
Straße Strasse Str Weg Platz Gasse Allee Ring Ufer rue avenue boulevard place chemin impasse quai Calle Avenida Plaza Paseo Camino
""".split()

#: Passwords that many people use.
COMMON_PASSWORDS = """
password letmein qwerty iloveyou dragon monkey football baseball sunshine princess welcome shadow superman batman master hunter hello
freedom whatever trustno1 admin login starwars passwort hallo schatz motdepasse azerty soleil doudou contraseña hola tequiero secret
""".split()

#: Words that follow the name of a secret without being one.
NO_SECRETS = """
a an and are be been by can cannot expired field for from has if in incorrect invalid is it missing must needed no none not null of on
optional or protected required reset string strong that the this to too true false true undefined unknown was weak will with wrong your
der die das ein eine falsch nicht ungültig und zu le la les un une est incorrect invalide pas el los incorrecta inválida no una
""".split()
