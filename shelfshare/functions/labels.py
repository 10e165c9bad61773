"""Channel and merchant-segment labels of a sales line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_or_unknown(merchant_type: Column) -> Column:
    """The line's channel, with NULL reported as ``UNKNOWN``."""
    return F.coalesce(merchant_type, F.lit("UNKNOWN"))


def merchant_segment(text: Column) -> Column:
    """``SMB`` when the free text contains ``SMB`` (case-sensitive), else ``Enterprise``.

    NULL and lower-case ``smb`` are Enterprise.
    """
    return F.when(text.contains("SMB"), F.lit("SMB")).otherwise(F.lit("Enterprise"))
