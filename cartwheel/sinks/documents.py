"""Profiles rendered as search-index documents.

Each profile becomes ``(index, doc_id, source)`` where ``source`` is a JSON
object with all 24 columns, NULLs as ``null`` and timestamps as ISO-8601
UTC text. Rendering runs on the executors; a bulk loader can stream the
rows per partition without gathering them on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.codec import JSON_WRITE_OPTIONS

DEFAULT_INDEX = "customer_profiles"


def profile_documents(profiles: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    body = F.to_json(F.struct(*[F.col(c) for c in schemas.PROFILE_FIELDS]), JSON_WRITE_OPTIONS)
    return profiles.select(F.lit(index).alias("index"), F.col("user_id").alias("doc_id"), body.alias("source"))
