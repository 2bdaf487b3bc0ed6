from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import documents, prose, words
from tillcraft.llm import blocks
from tillcraft.llm.blocks import BlockedCorpus
from tillcraft.sources.scratch import materialize


def test_tree_aggregation_gives_exact_totals_with_bounded_shard_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 400)
    monkeypatch.setattr(blocks, "TEAM_SIZE", 6)
    texts = [None, *[prose(seed) + " hot" * 20 for seed in range(90)], ""]
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def lookup_word_totals(block, totals):
        word_totals = totals[0][np.unique(block.words, return_inverse=True)[1]]
        totals_by_doc = pa.ListArray.from_arrays(
            [0, *np.cumsum(block.lengths)], word_totals
        )
        return pa.table({"doc_id": block.tags.field("doc_id"), "totals": totals_by_doc})

    corpus = BlockedCorpus(documents(spark, texts), ["doc_id"], materialize_and_record)
    counts = corpus.count(lambda block: np.unique(block.words, return_counts=True))
    result = dict(
        corpus.map(
            [counts], lookup_word_totals, "doc_id bigint, totals array<bigint>"
        ).collect()
    )

    expected = Counter(word for text in texts for word in words(text, lower=True))
    assert result == {
        i: [expected[word] for word in words(text, lower=True)]
        for i, text in enumerate(texts)
    }
    assert counts.agg(F.sum("n_keys"), F.sum("total")).first() == (
        len(expected),
        expected.total(),
    )
    encoded_df, *level_dfs = materialized_dfs
    assert encoded_df.count() >= 90 and len(level_dfs) == 3
    assert all(
        level_df.groupBy("shard").count().where("count > 18").isEmpty()
        for level_df in level_dfs
    )
