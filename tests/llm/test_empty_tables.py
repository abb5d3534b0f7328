"""Every corpus operator returns an empty result for empty input."""

import pytest

from separatrix import llm
from separatrix.llm.jobs import ENCODING_VOCABULARY, FERTILITY_VOCABULARIES
from tests.llm.texts import make_documents_df


def round_trip(docs):
    vocab_path = llm.vocabulary_path(ENCODING_VOCABULARY)
    return llm.bpe_decode(llm.bpe_encode(docs, vocab_path), vocab_path)


def get_fertility_vocabulary_paths():
    return list(map(llm.vocabulary_path, FERTILITY_VOCABULARIES))


OPERATORS = {
    "mix": lambda docs: llm.mix_sources(docs, llm.word_count("text")),
    "language": lambda docs: llm.LanguageModel.fit(docs).predict(docs),
    "assess": lambda docs: llm.assess_quality(docs, get_fertility_vocabulary_paths()),
    "filter": lambda docs: llm.filter_quality(docs, get_fertility_vocabulary_paths()),
    "groups": llm.SimHash().groups,
    "deduplicate": llm.SimHash().deduplicate,
    "encode and decode": round_trip,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
