"""Main content extraction: HTML leaf blocks, their feature vectors, and an LSTM block labeller."""

from separatrix.llm.extraction.labeller import BlockLabeller

__all__ = ["BlockLabeller"]
