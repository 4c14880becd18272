"""From raw model answers to merchant attribute rows, and text for embeddings.

Everything is regular expressions and higher-order functions inside the JVM;
the answer text is never evaluated as code. The steps:

1. ``extract_json_block``: the first brace-delimited object without inner braces,
   with ``//`` comments removed where they stand outside a double-quoted string.
2. ``repair_json_records``: trailing commas dropped, then the object is checked
   against a small grammar (quoted or bare keys; string, number, true, false or
   null values) and read into a map of texts.
3. ``merchant_attributes``: the eleven known keys as columns.
4. ``merchant_descriptions``: a fixed English paragraph per merchant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import col, shortest_decimal
from cardlens.schemas import MERCHANT_ATTRIBUTE_KEYS

# First '{' ... next '}' with no brace in between.
BLOCK_PATTERN = r"\{[^{}]*\}"
# On one line: everything before a '//' that is not inside a double-quoted
# string (quoted strings are consumed whole), then the comment to line end.
COMMENT_PATTERN = r'(?m)^((?:[^"\n/]|/(?!/)|"[^"\n]*")*+)//[^\n]*'

# Possessive repeats keep the matcher's stack flat, so a value can have any length.
_TEXT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING = f'"{_TEXT}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_KEY = rf'(?:{_STRING}|[A-Za-z_$][A-Za-z0-9_$]*+)'
_VALUE = f"(?:{_STRING}|{_NUMBER}|true|false|null)"
_PAIR = rf"\s*+{_KEY}\s*+:\s*+{_VALUE}\s*+"
# A whole object: '{', comma-separated pairs (or nothing), '}'.
OBJECT_PATTERN = rf"^\{{(?:{_PAIR}(?:,{_PAIR})*+|\s*+)\}}$"
# One pair, capturing the key (quoted or bare) and the raw value.
PAIR_PATTERN = (rf'(?:"({_TEXT})"|([A-Za-z_$][A-Za-z0-9_$]*+))\s*+:\s*+'
                rf"({_STRING}|{_NUMBER}|true|false|null)")


def extract_json_block(responses: DataFrame) -> DataFrame:
    """(response_id, merchant_name, status, block): one row per response id."""
    dedup = responses.dropDuplicates(["response_id"])
    raw = F.regexp_extract(F.col("raw_response"), BLOCK_PATTERN, 0)
    block = F.when(raw == "", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(raw, COMMENT_PATTERN, "$1"))
    return dedup.select(
        "response_id", "merchant_name",
        F.when(raw == "", F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        block.alias("block"))


def _decode_string(token: Column) -> Column:
    """Text of a JSON string literal (escapes resolved by the JSON reader)."""
    return F.element_at(F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>",
                                    {"allowUnquotedControlChars": "true"}), 1)


def _barrier(df: DataFrame, keep: list[str], cols: dict) -> DataFrame:
    """Project ``cols`` once: a one-element generator keeps the optimizer from
    inlining these (costly) expressions into every later use."""
    packed = F.explode(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return df.select(*keep, packed.alias("_p")).select(*keep, "_p.*")


def parse_relaxed_objects(df: DataFrame, block: str, keep: list[str]) -> DataFrame:
    """Add ``attrs`` map<string,string>: the relaxed JSON object in ``block``, or
    null when it does not parse or a key can't be decoded.

    Strings lose their quotes (escapes resolved), numbers keep their text,
    true/false become text, null stays null; a repeated key keeps its last value.
    """
    b = F.regexp_replace(F.col(block), r",(\s*)\}", "$1}")
    tokens = _barrier(df, keep, {
        "_ok": F.coalesce(b.rlike(OBJECT_PATTERN), F.lit(False)),
        "_qk": F.regexp_extract_all(b, F.lit(PAIR_PATTERN), 1),
        "_bk": F.regexp_extract_all(b, F.lit(PAIR_PATTERN), 2),
        "_v": F.regexp_extract_all(b, F.lit(PAIR_PATTERN), 3),
    })
    keys = F.zip_with("_qk", "_bk", lambda q, k: F.when(k != "", k).otherwise(_decode_string(
        F.concat(F.lit('"'), q, F.lit('"')))))
    texts = F.transform("_v", lambda v: F.when(v == "null", F.lit(None).cast("string"))
                        .when(v.startswith('"'), _decode_string(v))
                        .otherwise(v))
    pairs = _barrier(tokens, keep + ["_ok"], {"_k": keys, "_t": texts})
    empty = F.create_map().cast("map<string,string>")
    # Fold left to right; a later occurrence of a key replaces the earlier one.
    as_map = F.aggregate(
        F.arrays_zip(F.col("_k").alias("k"), F.col("_t").alias("v")), empty,
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["k"]),
                                    F.create_map(e["k"], e["v"])))
    return _barrier(pairs, keep, {"attrs": F.when(
        F.col("_ok") & ~F.exists("_k", lambda k: k.isNull()), as_map)})


def repair_json_records(blocks: DataFrame) -> DataFrame:
    """(response_id, status, attrs) from the output of ``extract_json_block``."""
    parsed = parse_relaxed_objects(blocks, "block", ["response_id"])
    return parsed.select("response_id",
                         F.when(F.col("attrs").isNotNull(), F.lit("ok")).otherwise(F.lit("failed"))
                         .alias("status"), "attrs")


def merchant_attributes(records: DataFrame, responses: DataFrame) -> DataFrame:
    """One attribute row per parsed answer, keyed by the name that was asked."""
    asked = responses.dropDuplicates(["response_id"]).select(
        "response_id", F.col("merchant_name").alias("asked_name"))
    vals = [F.nullif(F.try_element_at(F.col("attrs"), F.lit(k)), F.lit("")).alias(k)
            for k in MERCHANT_ATTRIBUTE_KEYS]
    out = (records.filter(F.col("status") == "ok")
           .join(asked, "response_id")
           .select("response_id", "asked_name", *vals))
    return out.na.drop(how="all", subset=MERCHANT_ATTRIBUTE_KEYS)


DESCRIPTION_TEMPLATE = (
    "{merchant_name} is a company in the {sector} sector, based in {city}, {country}. "
    "It has around {number_of_customers} customers and {daily_customers} daily customers. "
    "The yearly revenue is {yearly_revenue} with a valuation of {valuation}. "
    "Founded in {founded_year}, it has been in business for {years_in_business} years and "
    "employs approximately {num_employees} people.")


def fill_template(template: str) -> Column:
    """Column expression that fills ``{field}`` slots with column values; null -> ''."""
    parts, rest = [], template
    while "{" in rest:
        pre, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if pre:
            parts.append(F.lit(pre))
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit("")))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def merchant_descriptions(attributes: DataFrame) -> DataFrame:
    return attributes.select("response_id", "asked_name",
                             fill_template(DESCRIPTION_TEMPLATE).alias("text"))


def transaction_descriptions(txns: DataFrame, categories: DataFrame) -> DataFrame:
    """'Transaction of $<amount> at <merchant> in <country> for <category>'."""
    cats = categories.select(F.col("mcc").alias("_mcc"), F.col("category").alias("_category"))
    joined = txns.join(F.broadcast(cats), F.col("merchant_category_code") == F.col("_mcc"), "left")
    text = F.concat(F.lit("Transaction of $"), F.coalesce(shortest_decimal(AMOUNT), F.lit("")),
                    F.lit(" at "), F.coalesce(F.col("merchant_name"), F.lit("")),
                    F.lit(" in "), F.coalesce(F.col("merchant_country"), F.lit("")),
                    F.lit(" for "), F.coalesce(F.col("_category"), F.lit("")))
    return joined.select("network_transaction_id", text.alias("text"))


AMOUNT = "transaction_amount"


def row_text(df: DataFrame, null_text: str = "nan", exclude: tuple = ("received_at",)) -> DataFrame:
    """All string columns in table order joined by single spaces; nulls as 'nan'."""
    cols = [n for n, t in df.dtypes if t == "string" and n not in exclude]
    return df.select("network_transaction_id",
                     F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(null_text)) for c in cols])
                     .alias("text"))
