"""Parsing of JSON bodies ingested as raw text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
}


def prevent_filter_pushdown(expression: Column) -> Column:
    """Prevent an expensive expression from being inlined into filters on its result.

    The optimizer pushes a filter below a projection by duplicating the projected expression, but
    it never does so with the output of a generator.
    """
    return F.explode(F.array(expression))


def parse_bodies(raw_df: DataFrame, data_type: str) -> DataFrame:
    """Replace ``body`` with ``doc``, its content parsed as a struct or map of type ``data_type``.

    ``doc`` is null unless the entire body is a single JSON object, so a truncated response yields
    null instead of a partial result. Spark's parser stops after the first value. To detect trailing
    text, the body is parsed as the only element of an array inside a wrapper object. The wrapper
    ends with a checksum of the body, which the body itself cannot forge.
    """
    checksum = F.col("_seal")
    wrapped_json = F.concat(
        F.lit('{"values":['), "body", F.lit('],"seal":'), checksum, F.lit("}")
    )
    wrapper_schema = f"values array<{data_type}>, seal bigint, _unreadable string"
    parsed = F.from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS)
    is_valid_wrapper = F.col("doc._unreadable").isNull() & (
        F.col("doc.seal") == checksum
    )
    is_single_document = is_valid_wrapper & (F.size("doc.values") == 1)
    doc = F.when(is_single_document, F.col("doc.values")[0])
    hashed_df = raw_df.withColumn("_seal", F.xxhash64("body"))
    parsed_df = hashed_df.withColumn("doc", prevent_filter_pushdown(parsed))
    return parsed_df.withColumn("doc", doc).drop("body", "_seal")
