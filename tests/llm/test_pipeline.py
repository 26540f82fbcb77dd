"""All stages of the corpus pipeline on documents that the test makes up."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, topic string, tokens int, _id int, _key long"


def test_stages_take_effect_and_keep_all_columns(spark):
    passage = prose(5000, 80)
    texts = {i: " ".join(prose(6000 + i, 120)) for i in range(300)}
    texts |= {300: texts[0], 301: " ".join([*texts[1].split()[:-1], "changed"]), 302: None, 303: "", 304: "again and again so " * 60,
              305: " ".join([*prose(7000, 100), *passage]), 306: " ".join([*passage, *prose(7001, 100)])}
    rows = [(i, text, "en", "web", 1, "given", 2, 3, 4) for i, text in texts.items()] + [(None, texts[5], None, None, 1, "given", 2, 3, 4)]
    docs, kept = spark.createDataFrame(rows + rows[:3], SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        assert docs.columns == before.columns, name
        assert docs.where("topic <> 'given' OR tokens <> 2 OR _id <> 3 OR _key <> 4").isEmpty()
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
        assert docs.count() == len(kept[name]) or name == "quality rules"
    assert not {302, 303, 304} & kept["quality rules"].keys() and len(kept["quality rules"]) >= 295
    left = kept["near duplicates"]
    assert not {300, 301, None} & left.keys() and {0, 1, 5, 305, 306} <= left.keys()
    cut = kept["repeated passages"]
    assert cut[305] == texts[305] and cut[306] == " ".join(prose(7001, 100))
    pieces = corpus_pipeline.training_sequences(spark, docs, "").collect()
    tokens, filled = defaultdict(int), Counter()
    for piece in pieces:
        tokens[piece.doc_id] += piece.length
        filled[piece.sequence_id] += piece.length
    assert tokens.keys() == kept["target mixture"].keys()
    assert sorted(filled.values())[1:] == [2048] * (len(filled) - 1)


def test_empty_documents_pass_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
