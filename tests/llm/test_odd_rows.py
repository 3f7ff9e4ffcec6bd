"""Every operator gives each row a result, whatever the table holds."""

import os

import pytest

from churnlens.llm import bpe, decontamination, jaccard, language, lines, personal, repetition, sharding, toxicity, wordpiece


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


PER_ROW = {
    "language": lambda d: language.identify_languages(d, language.train_language_model(d)),
    "shards": lambda d: sharding.shard_documents(d, 8),
    "lines": lambda d: lines.LineIndex.build(d).clean(d),
    "repetition": repetition.measure_repetition,
    "bpe": lambda d: bpe.tokenize_documents(d, tokenizer("word_bpe_49k.json")),
    "pieces": lambda d: wordpiece.count_pieces(d, tokenizer("byte_bpe_50k.json")),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity_model(d, d.selectExpr("doc_id", "1 AS toxic"))),
    "personal": personal.find_personal_data,
    "groups": jaccard.similar_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(name, odd_rows, no_rows):
    found = PER_ROW[name](odd_rows).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in odd_rows.collect())
    assert PER_ROW[name](no_rows).collect() == []


def test_filters_keep_all_columns(spark, odd_rows, no_rows):
    items = spark.createDataFrame([(1, "one two three four"), (2, None), (3, "")], "item_id long, text string")
    model = language.train_language_model(odd_rows)
    for keep in (lambda d: decontamination.drop_copies(d, items), lambda d: language.keep_known_language(d, model), jaccard.keep_one_of_each):
        assert keep(odd_rows).columns == odd_rows.columns
        assert 0 < keep(odd_rows).count() < odd_rows.count()
        assert keep(no_rows).collect() == []
    assert decontamination.drop_copies(odd_rows, items.limit(0)).count() == odd_rows.count()
    assert decontamination.find_copies(odd_rows, items).count() == 3
