"""Find personal data and credentials in texts, with character spans.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Access keys, passwords, other phone numbers, postal addresses and names have no
one pattern: several weak labelers (patterns, gazetteers, context, shape) vote
on each candidate,
expectation-maximisation estimates from all votes how reliable each labeler
is, and a classifier of the span's own features is trained on the result.
All work on rows is DataFrame expressions; only counts per vote pattern, at
most a few hundred rows a kind, are read back to fit the small models.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import materialize
from churnlens.llm.gazetteer import COMMON_PASSWORDS, FAMILY_NAMES, GIVEN_NAMES, NO_SECRETS, STREET_WORDS

OPEN, CLOSE = "\ue000", "\ue001"
#: Patterns of the fixed kinds, in the order of the kinds.  Quantifiers are
#: possessive and starts are bounded where that keeps the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CREDENTIAL = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+"
#: Characters before a candidate that count as its context.
CONTEXT = 24
#: Elements of an array that are merged at once.
BLOCK = 64
ASSIGNED = r"[=:]\s*[\"']?$"
#: Weak labelers: each votes on a candidate by its text and what stands before it.
LABELERS = {
    "known_shape": lambda hit, before: hit.rlike("^(?:AKIA|ASIA)[0-9A-Z]{16}$|^gh[opsu]_[0-9A-Za-z]{20,}$|^sk-[0-9A-Za-z-]{20,}$|^[0-9a-f]{16,}$"),
    "named": lambda hit, before: before.rlike("(?i)(?:password|passwd|pwd|secret|token|api.?key|credential)"),
    "assigned": lambda hit, before: before.rlike(ASSIGNED),
    "mixed": lambda hit, before: F.regexp_count(hit, F.lit("[0-9][A-Za-z]")) >= 2,
}
#: Features of the final classifier.
FEATURES = {
    "long": lambda hit, before: F.length(hit) >= 18,
    "one_case": lambda hit, before: (hit == F.upper(hit)) | (hit == F.lower(hit)),
    "no_joiner": lambda hit, before: ~hit.rlike("[_-]"),
    "many_digits": lambda hit, before: F.length(_digits(hit)) * 5 >= F.length(hit),
    "after_sign": lambda hit, before: before.rlike(ASSIGNED),
}
ROUNDS = 50

Rules = dict[str, Callable[[Column, Column], Column]]


@dataclass(frozen=True)
class WeakKind:
    """Spans that only signs tell: what may be one, which texts can hold any, and who votes."""

    kind: str
    pattern: str
    texts: str
    labelers: Rules
    features: Rules
    #: Votes without which a candidate is taken for ordinary text.
    least: int = 0

    @property
    def seen(self) -> Rules:
        """What the classifier goes by; where votes are required, it knows them too."""
        return self.features | (self.labelers if self.least else {})


def _any(words: list[str]) -> str:
    return f"(?:{'|'.join(dict.fromkeys(words))})"


SECRET = r"(?:pass(?:word|wort|wd|phrase|code)|pwd|secret|token|api[_ -]?key|credentials?|mot de passe|contraseña|kennwort)"
NAME = r"\p{Lu}[\p{Ll}'’-]++(?:\p{Lu}\p{Ll}++)?"
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Don|Doña)"
INTRODUCED = r"(?:[Nn]ame(?: is|:)|I am|I'm|[Dd]ear|[Rr]egards,|[Ss]igned(?: by)?:?|[Cc]ontact:?|[Aa]ttn:?|heiße|[Ll]iebe[r]?|m'appelle|[Cc]her|[Cc]hère|me llamo|[Qq]uerid[oa])"
#: Kinds in the order in which they claim a span.
WEAK_KINDS = {
    # What follows the name of a secret, whatever it is made of.
    "secret": WeakKind(
        "credential", rf"(?i)(?<=\b{SECRET}[\"']?\s{{0,2}}(?:[=:]|\b(?:is|was|ist|lautet|est|es)\s)\s{{0,2}}[\"']?)(?![=:])[^\s\"'<>]{{2,}}[^\s\"'<>.,;:)]", f"(?i){SECRET}",
        {"assigned": lambda hit, before: before.rlike(ASSIGNED), "no_plain_word": lambda hit, before: ~hit.rlike(f"(?i)^{_any(NO_SECRETS)}$"),
         "common": lambda hit, before: hit.rlike(f"(?i)^{_any(COMMON_PASSWORDS)}[0-9!]*$"), "mixed": lambda hit, before: hit.rlike(r"[^\p{L}]")},
        {"letters": lambda hit, before: hit.rlike(r"^\p{L}+$"), "long": lambda hit, before: F.length(hit) >= 8}, 2),
    "credential": WeakKind("credential", CREDENTIAL, "[0-9]", LABELERS, FEATURES),
    "local_phone": WeakKind(
        "phone", r"(?<![\p{L}0-9+.,/(-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}+(?![\p{L}0-9]|[.,-][0-9])", "[0-9]",
        {"called": lambda hit, before: before.rlike(r"(?i)(?:phone|tel|call|mobile|cell|fax|whatsapp|sms|handy|telefon|rufen|appele[rz]|portable|llam[ae]|móvil)[^0-9]{0,12}$"),
         "grouped": lambda hit, before: hit.rlike(r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^0[0-9](?:[\x20.][0-9]{2}){4}$|^\(?0[0-9]{2,4}\)?[\x20/-]{1,2}[0-9][0-9\x20-]{4,9}$"),
         "prefixed": lambda hit, before: hit.rlike(r"^\(|^0[1-9]"), "digits": lambda hit, before: F.length(_digits(hit)).between(9, 11)},
        {"date": lambda hit, before: hit.rlike(r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"), "split": lambda hit, before: hit.rlike("[^0-9]")}, 2),
    "address": WeakKind(
        "address", rf"(?<![\p{{L}}0-9.,-])(?:[0-9]{{1,5}}[a-z]?,?\x20(?:(?:rue|avenue|boulevard|place|chemin|impasse|quai)(?:\x20(?:de|du|des|la|le|les|l'))*+(?:\x20?{NAME}){{1,3}}+|{NAME}(?:\x20{NAME}){{1,3}}+)"
        rf"|{NAME}(?:\x20(?:de|del|la|los|las|{NAME})){{0,4}}\.?,?\x20[0-9]{{1,4}}[a-z]?(?![\p{{L}}0-9.]))(?:,?\x20[0-9]{{4,5}}\x20{NAME})?+", "[0-9]",
        {"street": lambda hit, before: hit.rlike(rf"(?<!\p{{L}}){_any(STREET_WORDS)}(?!\p{{L}})|\p{{Ll}}(?:straße|strasse|str\.|weg|platz|gasse|allee)\x20"),
         "lives": lambda hit, before: before.rlike(r"(?i)(?:address|adresse|dirección|live[sd]? (?:at|in)|moved to|ship to|deliver to|wohn\p{L}* (?:in|an)(?: der)?|habite(?: au)?|vivo en)[:\s]*$"),
         "town": lambda hit, before: hit.rlike(r"[0-9]{4,5}\x20\p{L}+$"), "numbered": lambda hit, before: hit.rlike(r"^[0-9]{1,4}[a-z]?,?\x20|\x20[0-9]{1,3}[a-z]?$|\x20[0-9]{1,3}[a-z]?,")},
        {"long": lambda hit, before: F.length(hit) >= 12}, 2),
    "name": WeakKind(
        "name", rf"(?<![\p{{L}}'’-])(?:{NAME}(?:\x20(?:\p{{Lu}}\.|von|van|de|del|la|{NAME})){{0,2}}\x20{NAME}|(?<=\b{TITLE}\.?\x20|{INTRODUCED}\x20){NAME})", r"\p{Lu}\p{Ll}",
        {"given": lambda hit, before: hit.rlike(rf"(?:^|\x20){_any(GIVEN_NAMES)}(?!\p{{L}})"), "family": lambda hit, before: hit.rlike(rf"(?<!\p{{L}}){_any(FAMILY_NAMES)}$"),
         "titled": lambda hit, before: before.rlike(rf"\b{TITLE}\.?\s$") | hit.rlike(rf"^{TITLE}\x20"), "introduced": lambda hit, before: before.rlike(rf"{INTRODUCED}\s(?:{TITLE}\.?\s)?$"),
         "full": lambda hit, before: hit.rlike(rf"^{_any(GIVEN_NAMES)}\x20(?:.*\x20)?\p{{Lu}}\p{{L}}+$")},
        {"several": lambda hit, before: F.contains(hit, F.lit(" "))}, 2),
}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, kind: str, merge: Callable[[Column, Column], Column]) -> Column:
    """Every element merged with all before it; ``merge`` is associative and gets null where there is none before.

    Blocks are merged first and then joined, since each append copies its array.
    """
    none, last = F.expr(f"CAST(array() AS array<{kind}>)"), lambda done: F.try_element_at(done, F.lit(-1))
    grow = lambda done, value: F.array_append(done, merge(last(done), value))

    def join(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.expr(f"array(CAST(NULL AS {kind}))"), lambda done, block: grow(done, last(block)))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, b: F.transform(block, lambda v: merge(b, v))))

    starts = lambda all_: F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(BLOCK))
    merged = lambda all_: F.transform(starts(all_), lambda i: F.aggregate(F.slice(all_, i + 1, BLOCK), none, grow))
    return _bound(values, lambda all_: _bound(merged(all_), join))


def spans(text: Column, pattern: str, context: bool = False) -> Column:
    """Leftmost matches that don't overlap, as (start, end, hit) in characters.

    ``context`` adds ``before``, the characters before the match.
    ``text`` must not hold the two private-use marks that are put around each match.
    """
    parts = F.split(F.regexp_replace(text, F.lit(f"({pattern})"), F.lit(f"{OPEN}$1{CLOSE}")), f"[{OPEN}{CLOSE}]", -1)

    def place(parts: Column) -> Column:
        ends = running(F.transform(parts, F.char_length), "int", lambda a, b: F.coalesce(a, F.lit(0)) + b)
        found = F.zip_with(parts, ends, lambda part, end: F.struct((end - F.char_length(part)).alias("start"), end.alias("end"), part.alias("hit")))
        if context:
            tails = running(parts, "string", lambda a, b: F.right(F.concat(F.coalesce(a, F.lit("")), b), F.lit(CONTEXT)))
            found = F.zip_with(found, F.concat(F.array(F.lit("")), tails), lambda s, before: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["hit"].alias("hit"), before.alias("before")))
        return F.filter(found, lambda s, i: (i % 2 == 1) & s["hit"].isNotNull())

    kind = f"array<struct<start:int,end:int,hit:string{',before:string' * context}>>"
    return _bound(parts, lambda parts: F.when(F.size(parts) > 1, place(parts)).otherwise(F.expr(f"CAST(array() AS {kind})")))


def apart_from(found: Column, taken: Column) -> Column:
    """The spans in ``found`` that overlap none in ``taken``.

    In one list by start, the spans taken before may not end inside, and the next one may not start inside.
    """
    rows = F.array_sort(F.concat(
        F.transform(taken, lambda b: F.struct(b["start"].alias("start"), F.lit(False).alias("own"), b["end"].alias("end"), F.lit(None).cast("string").alias("hit"), F.lit(None).cast("string").alias("before"))),
        F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(True).alias("own"), m["end"].alias("end"), m["hit"].alias("hit"), m["before"].alias("before")))))

    def free(rows: Column) -> Column:
        ended = running(F.transform(rows, lambda r: F.when(~r["own"], r["end"])), "int", F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(~r["own"], r["start"]))), "int", F.least))
        near = F.zip_with(ended, starts, lambda e, s: F.struct(e.alias("ended"), s.alias("next")))
        judged = F.zip_with(rows, near, lambda r, n: F.when(r["own"] & (F.coalesce(n["ended"], r["start"]) <= r["start"]) & (F.coalesce(n["next"], r["end"]) >= r["end"]), r))
        return F.array_compact(judged)

    return F.when(F.size(found) > 0, F.when(F.size(taken) > 0, _bound(rows, free)).otherwise(rows))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number passes the Luhn check: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda hit: F.length(_digits(hit)).between(14, 19) & _luhn(_digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(10, 15),
}


@dataclass(frozen=True)
class SpanModel:
    """Log odds of a span with none of the features, and what each feature adds."""

    base: float
    added: dict[str, float]


def estimate_truth(votes: dict[tuple[int, ...], int], least: int = 0) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is real, by vote pattern, from how often each pattern occurs.

    Expectation-maximisation: the labelers are taken to err independently.
    It starts from the share of votes, and counts one made-up vote of either
    kind for each labeler so that no reliability reaches 0 or 1.  With fewer
    than ``least`` votes a candidate counts as not real throughout.
    """
    truth = {v: (sum(v) + 0.5) / (len(v) + 1) * (sum(v) >= least) for v in votes}
    for _ in range(ROUNDS):
        real = sum(n * truth[v] for v, n in votes.items())
        fake = sum(votes.values()) - real
        yes = [[(sum(n * w(truth[v]) for v, n in votes.items() if v[i]) + 1) / (size + 2) for i in range(len(next(iter(votes))))]
               for size, w in ((real, lambda p: p), (fake, lambda p: 1 - p))]
        fit = lambda v, rates: prod(r if x else 1 - r for x, r in zip(v, rates, strict=True))
        truth = {v: (a := (real + 1) * fit(v, yes[0])) / (a + (fake + 1) * fit(v, yes[1])) * (sum(v) >= least) for v in votes}
    return truth


def train_span_model(candidates: DataFrame, weak: WeakKind) -> SpanModel:
    """Fit the classifier on all candidates (``hit``, ``before``)."""
    flags = [rule(F.col("hit"), F.col("before")).cast("int").alias(f"{kind}{i}") for kind, rules in (("v", weak.labelers), ("f", weak.seen)) for i, rule in enumerate(rules.values())]
    rows = candidates.select(*flags).groupBy(*[f"v{i}" for i in range(len(weak.labelers))], *[f"f{i}" for i in range(len(weak.seen))]).count().collect()
    if not rows:
        return SpanModel(-1.0, {})
    votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        votes[tuple(r[: len(weak.labelers)])] = votes.get(tuple(r[: len(weak.labelers)]), 0) + r["count"]
    truth = estimate_truth(votes, weak.least)
    weight = [(tuple(r[len(weak.labelers) : -1]), r["count"] * truth[tuple(r[: len(weak.labelers)])], r["count"] * (1 - truth[tuple(r[: len(weak.labelers)])])) for r in rows]
    real, fake = sum(w[1] for w in weight), sum(w[2] for w in weight)
    base, added = log((real + 1) / (fake + 1)), {}
    for i, name in enumerate(weak.seen):
        p = (sum(w[1] for w in weight if w[0][i]) + 1) / (real + 2)
        q = (sum(w[2] for w in weight if w[0][i]) + 1) / (fake + 2)
        base += log((1 - p) / (1 - q))
        added[name] = log(p / q) - log((1 - p) / (1 - q))
    return SpanModel(base, added)


def _written(found: Column) -> Column:
    """Spans as kind:start:end, by start and then by kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts and spans of every text: ``key``, n_email, n_ip, n_card, n_phone, base_spans, spans.

    Positions count characters, the end exclusive.  ``base_spans`` has the four
    fixed kinds, ``spans`` also credentials, local phone numbers, addresses and
    names that overlap none of them.  A null or empty text has no spans;
    repeated rows are each reported.
    """
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    marked = F.when(F.contains(raw, F.lit(OPEN)) | F.contains(raw, F.lit(CLOSE)), F.translate(raw, OPEN + CLOSE, "??")).otherwise(raw)
    rows = docs.select(F.col(key).alias("id"), marked.alias("t"))
    # Every fixed kind needs a digit or an @; most texts have neither.
    plain = ~F.col("t").rlike("[0-9@]")
    order = {kind: i for i, kind in enumerate([*PATTERNS, "credential", "address", "name"])}
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,end:int,kind:string>>)")

    def of_kind(kind: str) -> Column:
        good = F.filter(spans(F.col("t"), PATTERNS[kind]), lambda s: VALID[kind](s["hit"]))
        return F.when(plain, none).otherwise(F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))))

    def maybe(weak: WeakKind) -> Column:
        return F.when(F.col("t").rlike(weak.texts), spans(F.col("t"), weak.pattern, context=True))

    found = rows.select("id", *[of_kind(k).alias(k) for k in PATTERNS], *[maybe(w).alias(name) for name, w in WEAK_KINDS.items()])
    stored = materialize(found).withColumn("base", F.concat(*[F.col(k) for k in PATTERNS]))
    models = {name: train_span_model(stored.select(F.explode(apart_from(F.col(name), F.col("base"))).alias("m")).select("m.hit", "m.before"), weak)
              for name, weak in WEAK_KINDS.items()}

    def real(m: Column, weak: WeakKind, model: SpanModel) -> Column:
        odds = F.lit(model.base)
        for name, added in model.added.items():
            odds = odds + F.when(weak.seen[name](m["hit"], m["before"]), added).otherwise(0.0)
        if not weak.least:
            return odds > 0
        return (odds > 0) & (sum(rule(m["hit"], m["before"]).cast("int") for rule in weak.labelers.values()) >= weak.least)

    def accepted(name: str, weak: WeakKind, model: SpanModel) -> Column:
        free = _bound(F.filter(name, lambda m: real(m, weak, model)), lambda found: apart_from(found, F.col("taken")))
        return F.transform(free, lambda m: F.struct(m["start"].alias("start"), F.lit(order[weak.kind]).alias("rank"), m["end"].alias("end"), F.lit(weak.kind).alias("kind")))

    joined = stored.withColumn("taken", F.col("base"))
    for name, weak in WEAK_KINDS.items():
        joined = joined.withColumn("taken", F.concat("taken", F.coalesce(accepted(name, weak, models[name]), none)))

    return joined.select(
        F.col("id").alias(key), *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS], _written(F.col("base")).alias("base_spans"),
        _written(F.col("taken")).alias("spans"))
