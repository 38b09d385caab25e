"""Redact the spans detected by the PII and secret scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    element_at,
    format_string,
    greatest,
    substr,
    substring,
    transform,
    upper,
    when,
)

from wicketlake.llm.expressions import let, prefix_scan


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of ``spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null text stays null.
    """
    text, spans = col("text"), col("spans")

    def replace_spans(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = substring(text, max_ends[i] + 1, span.start - max_ends[i])
            placeholder = format_string("[%s]", upper(span.kind))
            return when(span.start >= max_ends[i], concat(prefix, placeholder))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return docs.withColumn("text", let(prefix_scan(spans.end, greatest), replace_spans))
