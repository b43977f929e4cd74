"""Replace detected PII mentions with their surrogates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    translate,
    upper,
    when,
    zip_with,
)

from curbhouse.functions.records import named, make_struct
from curbhouse.llm.pii import detection
from curbhouse.llm.pii.names import NAMES
from curbhouse.llm.pii.surrogates import assign_surrogates
from curbhouse.scratch import materialize


def replace_personal_data(
    documents: DataFrame,
    key: str,
    report_as: str | None = None,
    card_likes: bool = False,
) -> DataFrame:
    """Replace each PII mention in ``text`` with a surrogate, preserving all rows and columns.

    Detects email addresses, phone, card, account and social security numbers, IP addresses,
    credentials and person names. Surrogates preserve the kind, script and format of the mention,
    and the gender of names. All mentions of an entity get the same surrogate across documents and
    spellings, and distinct entities get distinct surrogates. Without the secret ``key``, a guessed
    value cannot be checked against a surrogate. Note that the key appears in the query plan and
    therefore in event logs.

    Numbers with check digits must pass validation. ``card_likes`` also replaces any 16-digit number
    formatted like a card, since a mistyped number can still identify its owner. Surrogates for
    these numbers fail the Luhn check.

    Null texts and texts without mentions are unchanged. Texts are never truncated, and duplicate
    rows are preserved. If set, ``report_as`` names an added column listing the PII kinds replaced.
    """
    if not key:
        raise ValueError("The key must not be empty")

    # Most documents contain no PII, so avoid materializing or shuffling them.
    is_candidate = detection.may_contain_pii(col("text"))
    row = struct("*").alias("row")
    clean = documents.filter(~is_candidate).select(
        row, array().cast("array<string>").alias("kinds")
    )
    candidates = materialize(
        documents.filter(is_candidate).select(
            row,
            *named(row_id=monotonically_increasing_id()),
            detection.mention_pattern(col("text")).alias("pattern"),
        )
    )
    mentions = materialize(_extract_mentions(candidates, card_likes))
    surrogates = assign_surrogates(mentions.filter(col("kind").isNotNull()), key)

    replacement = make_struct(
        place=col("place"), kind=col("kind"), text=_format_surrogate()
    )
    replacements_by_row = (
        mentions.join(surrogates, ["kind", "entity"], "left")
        .groupBy("row_id")
        .agg(sort_array(collect_list(replacement)).alias("new"))
    )
    gaps = split("row.text", col("pattern"))
    segments = zip_with(gaps, "new.text", lambda gap, text: concat_ws("", gap, text))
    text = coalesce(array_join(segments, ""), "row.text")
    replaced = candidates.join(replacements_by_row, "row_id", "left").select(
        col("row").withField("text", text).alias("row"),
        coalesce(array_compact("new.kind"), array()).alias("kinds"),
    )

    columns = [
        col("row")[name].alias(name) for name in documents.columns if name != report_as
    ]
    report_columns = [col("kinds").alias(report_as)] if report_as else []
    return clean.unionByName(replaced).select(*columns, *report_columns)


def _extract_mentions(candidates: DataFrame, card_likes: bool) -> DataFrame:
    """Extract each mention with its index (``place``), preserved ``prefix`` and ``body``."""
    matches = regexp_extract_all("row.text", col("pattern"), lit(0))
    kind, mention = col("kind"), col("mention")
    return (
        candidates.select("row_id", posexplode(matches).alias("place", "mention"))
        .withColumn("kind", detection.classify_mention(mention, card_likes))
        .withColumn("prefix", detection.preserved_prefix(kind, mention))
        .withColumn("body", substr(mention, length("prefix") + 1))
        .withColumn("entity", detection.normalize_entity(kind, col("body")))
        .drop("mention")
    )


def _format_surrogate() -> Column:
    """Apply the mention's format and case to its surrogate, or keep the mention if it has none."""
    kind = col("kind")
    body = col("body")
    surrogate = col("surrogate")
    separators = split(body, "[0-9A-Z]")
    characters = split(surrogate, "")
    interleaved = zip_with(
        separators, characters, lambda sep, char: concat_ws("", sep, char)
    )
    formatted = (
        when(kind.isNull(), body)
        .when(kind.isin(*detection.FORMATTED_KINDS), array_join(interleaved, ""))
        .when(kind == "secret", surrogate)
        .when((body == upper(body)) & (body != lower(body)), upper(surrogate))
        .when(
            kind.isin(*NAMES),
            translate(initcap(translate(surrogate, "-", " ")), " ", "-"),
        )
        .otherwise(surrogate)
    )
    return concat("prefix", formatted)
