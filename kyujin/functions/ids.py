"""Deterministic advert keys and embedded origin IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How reposts embed the origin (geekly) site ID: openwork '<hex>/<ID>_<yyyymmdd>',
# mid_tenshoku '... GKL-<ID><yyyymmdd>'.
OPENWORK_EMBED = r"^[0-9a-f]+/(\d+)_\d{8}$"
MID_TENSHOKU_EMBED = r"GKL-(\d+)\d{8}$"
HEX64 = r"^[0-9a-f]{64}$"


def posting_key(platform: Column, source_id: Column) -> Column:
    """Lower-case hex SHA-256 of the site name directly followed by the site's ID.

    ``concat`` is null when either part is null, so a missing part gives a null key.
    """
    return F.sha2(F.concat(platform, source_id), 256)


def embedded_origin_id(platform: Column, source_id: Column) -> Column:
    """The origin site ID a repost embeds, or null for adverts that embed none."""
    ow = F.regexp_extract(source_id, OPENWORK_EMBED, 1)
    mt = F.regexp_extract(source_id, MID_TENSHOKU_EMBED, 1)
    return (
        F.when((platform == "openwork") & source_id.rlike(OPENWORK_EMBED), ow)
        .when((platform == "mid_tenshoku") & source_id.rlike(MID_TENSHOKU_EMBED), mt)
    )
