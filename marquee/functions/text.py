"""Text expressions for trimming, tokenization and name hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020. Spark's built-in trim leaves tabs and carriage returns in place.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def search_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order. 'Sci-Fi' yields two terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def genre_terms(genres: Column | str) -> Column:
    """Split genres on pipes and whitespace into lowercase terms. 'Sci-Fi' yields one term."""
    return F.regexp_extract_all(F.lower(genres), F.lit(r"[^|\s]+"), 0)


def comma_separated(text: Column) -> Column:
    """Split on commas without trimming fields. Trailing empty fields are dropped, but '' yields one empty field."""
    stripped = F.rtrim(text, F.lit(","))
    only_commas = (stripped == "") & (text != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )


def name_hash(name: Column | str) -> Column:
    """Hash a name to a user id: ``h = 31 * h + code_unit`` over its UTF-16 code units, wrapped to signed 32 bits."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(name, "UTF-16BE")), F.lit("...."), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda unsigned: (unsigned + 2**31) % 2**32 - 2**31,
    )
