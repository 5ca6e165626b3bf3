"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate candidate spans, which may overlap (``candidates``). Spans that pass
strict validation are always accepted. The rest are scored by boosted trees (``boosting``) on format
and context features, and compared with a calibrated threshold for each PII kind (``detector``).

The trees are compiled to SQL, so inference on a corpus is a single projection of built-in functions.
"""

from tillstar.llm.pii.detector import Detector, fit_detector, redact, with_personal_data
from tillstar.llm.pii.examples import made_up_examples

__all__ = [
    "Detector",
    "fit_detector",
    "made_up_examples",
    "redact",
    "with_personal_data",
]
