"""Keep API keys out of stored text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything after "appid=" up to the next "&" or the end of the text.
APPID_PATTERN = r"appid=[^&]*"
APPID_MASK = "appid=***"


def mask_api_key(text: Column | str) -> Column:
    """The text with every API key value replaced by ``***``; null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, APPID_PATTERN, APPID_MASK)
