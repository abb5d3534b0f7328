"""Text toxicity scoring based on individual terms and their pairwise interactions."""

from separatrix.llm.toxicity.machine import Training
from separatrix.llm.toxicity.model import ToxicityModel

__all__ = ["ToxicityModel", "Training"]
