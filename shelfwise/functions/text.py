"""Text cleaning: white-space trimming and display names of attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter;
    lower-case every other letter. Unicode letters count as letters."""
    chars = F.split(c, "")
    return F.when(
        c.isNotNull(),
        F.array_join(
            F.transform(
                chars,
                lambda ch, i: F.when(
                    (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
                ).otherwise(F.lower(ch)),
            ),
            "",
        ),
    )


def clean_attribute_name(c: Column) -> Column:
    """Display name of an attribute: '_' and '-' become spaces, the text is
    title-cased, then 'Sku' becomes 'SKU' and 'Ba' becomes 'BA'
    ('base_color' gives 'BAse Color')."""
    spaced = F.translate(c, "_-", "  ")
    return F.replace(F.replace(title_case(spaced), F.lit("Sku"), F.lit("SKU")), F.lit("Ba"), F.lit("BA"))


def proper_first(c: Column) -> Column:
    """First letter upper-case, the rest lower-case ('INCOME' gives 'Income')."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
