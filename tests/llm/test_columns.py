"""Columns that are called like the operators' own pass through."""

import pytest

from rcflow.llm.line_dedup import drop_shared_lines
from rcflow.llm.mixing import mix_sources, repeated_texts
from rcflow.llm.simhash import one_per_group, simhash_groups
from rcflow.llm.toxicity import ToxicityModel, score_toxicity

OPERATORS = {
    "lines": drop_shared_lines, "mix": mix_sources, "repeats": lambda docs: repeated_texts(mix_sources(docs, share=1, max_epochs=1)),
    "groups": lambda docs: one_per_group(docs, simhash_groups(docs)), "toxicity": lambda docs: score_toxicity(docs, ToxicityModel({})),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns(spark, name):
    extra = ["_row", "_gone", "_lines", "_key", "_Mix", "_copy", "_found", "doc", "own", "chosen", "root", "line"]
    docs = spark.createDataFrame([(1, "one line\nmore", "s", *extra)], ["doc_id", "text", "source", *extra])
    row = OPERATORS[name](docs).first()
    assert [row[c] for c in extra] == extra and row.text == "one line\nmore"
