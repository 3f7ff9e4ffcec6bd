"""Operators on whole tables against brute force, and learnt models on held-out rows."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from churnlens.llm import jaccard, language, lines, personal, queries, sharding
from churnlens.llm.components import connected_components
from churnlens.llm.cuckoo import CuckooFilter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] for r in queries.read(spark, small, "documents").collect()}


def test_language_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = {r["doc_id"]: r["lang"] for r in queries.read(spark, root, "documents").where("lang IS NOT NULL").collect()}
    found = [r for r in queries.language_predictions(spark, root).collect() if r["held_out"] and r["doc_id"] in known]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in found)
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in found]) > 0.98


def test_texts_in_other_languages_go(spark, data_dir):
    docs = queries.read(spark, f"{data_dir}/sf0.01", "documents")
    others = {
        "ru": "Комитет собрался во вторник, чтобы обсудить новый бюджет, и большинство членов согласились.",
        "zh": "委员会星期二开会讨论新的预算，大多数成员同意应该在学校上花更多的钱。",
        "it": "Il comitato si è riunito martedì per discutere il nuovo bilancio e la maggior parte dei membri ha convenuto di spendere di più per le scuole.",
        "no": "Komiteen møttes på tirsdag for å diskutere det nye budsjettet, og de fleste medlemmene var enige om at mer penger burde brukes på skolene.",
        "made-up letters": "xqzj kvwpt bgqmx zzkrw jfhqp vxcnm qwrtp lkjhg zxcvb mnbqw ptrkl xvzqj wkqpf hgjxz",
    }
    model = language.train_language_model(docs)
    assert language.keep_known_language(spark.createDataFrame(list(others.items()), "doc_id string, text string"), model).collect() == []
    learnt = docs.where("text RLIKE '[a-z]{3}'")
    assert language.keep_known_language(learnt, model).count() >= 0.999 * learnt.count()


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    known = {r["doc_id"]: r["toxic"] for r in queries.read(spark, root, "labels").collect()}
    found = [r for r in queries.toxicity_scores(spark, root).collect() if r["held_out"] and known.get(r["doc_id"]) is not None]
    assert np.mean([r["predicted"] == known[r["doc_id"]] for r in found]) > 0.95


def test_shards_are_balanced_and_keep_groups(spark, small, texts):
    rows = queries.balanced_shards(spark, small).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[texts[r["doc_id"]]].append(r["shard"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    assert all(len(set(s)) == 1 for s in shards.values())
    for shard in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_smallest_capacity_against_all_partitions(spark):
    draw = np.random.default_rng(4)
    for n in (1, 2, 5, 40, 300):
        size = draw.integers(1, 50, size=n)
        rows = spark.createDataFrame([(int(h) * 977 - (1 << 62), int(s)) for h, s in zip(draw.permutation(n), size, strict=True)], "h long, size long")
        plan = sharding.plan_shards(rows, 4)
        assert not plan.alone or n < 10
        sums = Counter()
        for r in rows.withColumn("shard", plan.shard_of(rows["h"])).collect():
            sums[r["shard"]] += r["size"]
        if not plan.alone:
            ordered = [r["size"] for r in rows.orderBy("h").collect()]
            best = {0: 0}  # end of the last shard -> smallest largest shard
            for _ in range(4):
                best = {e: min(max(m, sum(ordered[b:e])) for b, m in best.items() if b <= e) for e in range(n + 1)}
            assert max(sums.values()) == best[n]


def test_a_large_group_gets_its_own_shard(spark):
    rows = spark.createDataFrame([(7, 10)] * 100 + [(i * 1000, 10) for i in range(1, 201)], "h long, size long")
    plan = sharding.plan_shards(rows, 5)
    counts = rows.withColumn("shard", plan.shard_of(rows["h"])).groupBy("shard").count().collect()
    assert plan.alone == [7] and sorted(r["count"] for r in counts) == [50, 50, 50, 50, 100]


def wanted_lines(texts):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i
    return {i: "\n".join(line for line in (t or "").split("\n") if stays(i, line)) for i, t in texts.items()}


def test_shared_lines_go_from_all_but_the_last_document(spark, small, texts):
    wanted = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in wanted_lines(texts).items()}
    assert {r["doc_id"]: r["kept_sha256"] for r in queries.shared_lines(spark, small).collect()} == wanted


def test_line_index_follows_insertions_and_deletions(spark):
    line = "this line is long enough to count"
    texts = {i: f"{line}\nown line of document number {i}\nshort" + ("\nanother line that some documents share" if i % 2 else "") for i in range(8)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = lambda index, some: {r["doc_id"]: r["kept_text"] for r in index.clean(some).collect()}
    first = docs.where("doc_id < 2")
    index = lines.LineIndex.build(first)
    assert kept(index, first) == {i: texts[i] for i in range(2)}
    index = index.insert(docs.where("doc_id >= 2"))
    assert kept(index, docs) == wanted_lines(texts)
    index = index.delete(docs.where("doc_id >= 5").select("doc_id"))
    assert kept(index, docs.where("doc_id < 5")) == wanted_lines({i: texts[i] for i in range(5)})
    index = index.delete(docs.where("doc_id BETWEEN 2 AND 4").select("doc_id"))
    assert kept(index, first) == {i: texts[i] for i in range(2)}


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, size=30_000)
    own = CuckooFilter.sized(len(keys))
    own.insert(keys)
    assert own.contains(keys).all() and len(own) == len(keys)
    own.delete(keys[:20_000])
    assert own.contains(keys[20_000:]).all() and own.contains(keys[:20_000]).mean() < 0.01
    own = CuckooFilter.from_bytes(own.to_bytes())
    own.delete(keys[20_000:])
    assert len(own) == 0
    with pytest.raises(OverflowError):
        own.insert(np.arange(own.table.size))


def groups_by_brute_force(texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_of_near_copies(spark, small, texts):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicates(spark, small).collect()}
    assert found == groups_by_brute_force(texts)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    words = [f"w{i}" for i in range(60)]
    copy, near, other = " ".join(words), " ".join(["new", *words]), "a text that is like none of the others here"
    rows = [(None, copy, "a"), (None, copy, "b"), (5, near, "c"), (5, near, "c"), (5, copy, "d"), (9, copy, "e"), (9, other, "f"), (None, "", "g"), (None, "", "g"), (None, None, "h")]
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r["source"] for r in kept if r["text"] in (copy, near)) in (["c"], ["d"])
    assert sorted(r["source"] for r in kept if r["text"] not in (copy, near)) == ["f", "g", "g", "h"]
    unknown = spark.createDataFrame([(None, copy, "same")] * 3 + [(None, near, "n")], "doc_id long, text string, source string")
    assert jaccard.keep_one_of_each(unknown).count() == 1


def test_large_regions_are_joined_exactly(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PIVOT_ROUNDS", 1)
    draw = np.random.default_rng(11)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(150):  # copies at many distances from each other, all in the same regions
        words = list(base)
        for place in draw.choice(60, size=draw.integers(0, 5), replace=False):
            words[place] = f"x{draw.integers(3)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    assert found == groups_by_brute_force(texts)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_copies_of_benchmark_items(spark):
    item = " ".join(f"fact{i}" for i in range(30))
    edited = item.replace("fact7 ", "changed ").replace("fact15 ", "").replace("fact22", "fact22 added")
    docs = {1: f"before {item} after", 2: f"before {edited.upper()}! after", 3: "fact1 fact2 fact3 and nothing more", 4: " ".join(reversed(item.split()))}
    found = queries.decontamination.find_copies(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame([("a", item)], "item_id string, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, "a"), (2, "a")}
    assert next((r["score"], r["first_word"], r["end_word"]) for r in found if r["doc_id"] == 1) == (1.0, 1, 31)


def test_copies_with_an_edit_every_few_words(spark):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in (16, 25, 40)}
    edits = {"whole": lambda i, w: [w], "missing": lambda i, w: [] if i % 6 == 5 else [w], "added": lambda i, w: [w, "new"] if i % 3 == 1 else [w]}
    edits |= {f"every {k}": lambda i, w, k=k: ["changed" if i % k == k - 1 else w] for k in (5, 6, 7)}
    edits["pairs"] = lambda i, w: [w, "new"] if i % 2 else [w]
    docs = [(f"{n} {name}", " ".join(["before", *[x for i, w in enumerate(words) for x in edit(i, w)], "after"])) for n, words in items.items() for name, edit in edits.items()]
    found = queries.decontamination.find_copies(spark.createDataFrame(docs, "doc_id string, text string"), spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(name, int(name.split()[0])) for name, _ in docs}


def test_copies_equal_aligning_all_pairs(spark):
    find = queries.decontamination
    draw = np.random.default_rng(9)
    items = ["What is the capital of France?", "Who wrote it?", "Yes", "Name the largest planet in our solar system.", *[" ".join(f"w{k}" for k in draw.integers(12, size=n)) for n in (5, 6, 8, 13, 16, 30)]]
    docs = ["He asked what is the matter with you today", "so what is the capital of france then", "Yes.", "yes it is", "who wrote it", "I know who wrote it", "name the largest moon in our solar system", None, ""]
    for _ in range(300):
        words = " ".join(items).lower().replace("?", "").replace(".", "").split()
        first = draw.integers(len(words) - 25)
        docs.append(" ".join(w if draw.random() < 0.85 else "other" for w in words[first : first + draw.integers(1, 25)]))
    codes = lambda text: np.array([hash(w) for w in find.words_of(text)])
    wanted = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            a, b = codes(item), codes(doc)
            whole = len(a) == len(b) and (a == b).all()
            if whole if len(a) < find.LEAST_ITEM else len(b) and find.align(a, b)[0] >= find.least_score(len(a)):
                wanted.add((d, i))
    assert {(1, 0), (2, 2), (4, 1)} <= wanted and not wanted & {(0, 0), (3, 2), (5, 1)}
    found = find.find_copies(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted


def test_personal_data_against_plain_patterns(spark):
    # Made-up addresses, numbers and keys.
    texts = ["a.b@c.example_d@e.example, x@y z@@q.r", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3", "4111 1111-1111 1111, 4111111111111112 12", "+1 (555) 010-0199 +49 30 +1234567890123456",
             "é@ü ñ 10.0.0.1 a@b.example", 'token = "9f8e7d6c5b4a39281706abcdef012345" and password=1a2b3c4d5e6f7a8b9c, not lots-of-words-2', "7" * 5000, "a" * 5000 + "@", None]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, hit):
        digits = re.sub("[^0-9]", "", hit)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in hit.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    rows = {r["doc_id"]: r for r in personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(kind, m.group()))
        assert rows[i]["base_spans"] == ",".join(f[2] for f in found)
    assert rows[5]["spans"] == "credential:9:41,credential:56:74"


def test_personal_data_in_a_text_of_very_many_matches(spark):
    # A made-up server log: each line has an address and a session key.
    count, line = 20_000, "10.20.30.40 token=ab12cd34ef56gh\n"
    row = personal.find_personal_data(spark.createDataFrame([(1, line * count)], "doc_id long, text string")).first()
    assert row["n_ip"] == count
    assert row["spans"] == ",".join(f"ip:{i}:{i + 11},credential:{i + 18}:{i + 32}" for i in range(0, count * len(line), len(line)))


def test_personal_data_without_a_fixed_pattern(spark):
    # Made-up people, numbers, addresses and passwords.
    wanted = {
        "my password: hunter2 for now": ["credential:hunter2"], "the password is correct-Horse!x9 today": ["credential:correct-Horse!x9"], "pwd=letmein": ["credential:letmein"],
        "call me: (555) 010-0199 today": ["phone:(555) 010-0199"], "Tel. 030 1234567": ["phone:030 1234567"],
        "I live at 12 Maple Street, near you": ["address:12 Maple Street"], "wohnt in Gartenstraße 5, 10115 Berlin": ["address:Gartenstraße 5, 10115 Berlin"],
        "he met Mary Johnson there": ["name:Mary Johnson"], "ask Dr. Peter Weber about it": ["name:Peter Weber"],
        "the password is wrong": [], "password: required": [], "on 2024-05-17 12 we met": [], "the Apache License, Version 2.0.": [], "in New York and Old Town": [], "Chapter 12 of it": [],
    }
    rows = personal.find_personal_data(spark.createDataFrame([(t, t) for t in wanted], "doc_id string, text string")).collect()
    cut = lambda text, span: (p := span.split(":")) and f"{p[0]}:{text[int(p[1]) : int(p[2])]}"
    assert {r["doc_id"]: [cut(r["doc_id"], s) for s in r["spans"].split(",") if s] for r in rows} == wanted


def test_labelers_that_agree_are_trusted():
    truth = personal.estimate_truth({(1, 1, 1): 90, (0, 0, 0): 300, (1, 1, 0): 10, (0, 0, 1): 40})
    assert truth[1, 1, 0] > 0.5 > truth[0, 0, 1]


def test_pipeline_keeps_columns_and_catches_copies(spark, small):
    docs = queries.read(spark, small, "documents")
    result = corpus_pipeline.run(spark, small).toPandas()
    assert 0 < len(result) < docs.count() and (result["n_tokens"] > 0).mean() > 0.9
    stage = dict(corpus_pipeline.STAGES)["lines"](spark, docs, small)
    assert stage.columns == docs.columns and stage.count() == docs.count()
    assert stage.where("n_chars <> char_length(text)").count() == docs.where("n_chars <> char_length(text)").count()


def test_sets_are_only_compared_where_sketches_allow_a_link(spark, monkeypatch):
    draw = random.Random(7)
    lines = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(10)) for _ in range(60)]
    texts = [" ".join(draw.sample(lines, 30)) for _ in range(40)]  # any two share about a third of their shingles
    built, sets = [], jaccard._Judge.sets

    def counted(self, pairs):
        made = sets(self, pairs)
        built.append(made.count())
        return made

    monkeypatch.setattr(jaccard._Judge, "sets", counted)
    found = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found) and len(found) == 40
    assert sum(built) == 0
