"""Operators that turn raw text into training data for language models.

The rest of the library does not import this package. It requires ``regex``, ``sentencepiece``,
``tiktoken``, ``tokenizers`` and ``xxhash``. Empty input always produces empty output.
"""

from separatrix.llm.bpe import bpe_decode, bpe_encode
from separatrix.llm.chat import ChatTemplate, PartVisitor, content_part
from separatrix.llm.extraction import BlockLabeller
from separatrix.llm.language import LanguageModel
from separatrix.llm.mixing import Temperature, mix_sources, word_count
from separatrix.llm.periodic import collapse_runs, periodic_runs, strongest_run
from separatrix.llm.quality import Band, assess_quality, filter_quality
from separatrix.llm.repair import (
    EditCosts,
    RoleGrammar,
    plan_repairs,
    repair_report,
    repaired_turns,
)
from separatrix.llm.search import quantize, top_k_search
from separatrix.llm.sharding import hilbert_shards, read_shards, write_shards
from separatrix.llm.simhash import SimHash
from separatrix.llm.token_counts import count_tokens
from separatrix.llm.toxicity import ToxicityModel, Training
from separatrix.llm.vocabulary import vocabulary_path

__all__ = [
    "Band",
    "BlockLabeller",
    "ChatTemplate",
    "EditCosts",
    "LanguageModel",
    "PartVisitor",
    "RoleGrammar",
    "SimHash",
    "Temperature",
    "ToxicityModel",
    "Training",
    "assess_quality",
    "bpe_decode",
    "bpe_encode",
    "collapse_runs",
    "content_part",
    "count_tokens",
    "filter_quality",
    "hilbert_shards",
    "mix_sources",
    "periodic_runs",
    "plan_repairs",
    "quantize",
    "read_shards",
    "repair_report",
    "repaired_turns",
    "strongest_run",
    "top_k_search",
    "vocabulary_path",
    "word_count",
    "write_shards",
]
