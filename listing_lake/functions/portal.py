"""Portal-specific parsing rules for listing links, pagination links and prices."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    transform,
)

# An integer amount: digits, then any three-digit groups, each preceded by one thousands separator.
_AMOUNT = r"[0-9]+(?:[,.'’ \x{A0}][0-9]{3})*+"


@dataclass(frozen=True)
class Portal:
    """Parsing configuration for a portal. The defaults match its English-language pages.

    The default ``id_pattern`` captures the first digits in a link, even those in a slug such as
    ``4-room-flat``. Use ``/([0-9]+)(?:[?#]|$)`` to capture the last path segment instead.
    """

    listing_prefix: str = "/en/d"
    id_pattern: str = "([0-9]+)"
    page_pattern: str = "pn=([0-9]+)"
    currencies: tuple[str, ...] = ("CHF", "EUR")

    def listing_ids(self, hrefs: Column) -> Column:
        """Extract listing ids from a page's links, preserving order and duplicates."""
        listing_hrefs = F.filter(
            hrefs, lambda href: href.startswith(self.listing_prefix)
        )
        return _extract_numbers(listing_hrefs, self.id_pattern, "bigint")

    def page_numbers(self, hrefs: Column) -> Column:
        """Extract result page numbers from a page's links, preserving order and duplicates."""
        return _extract_numbers(hrefs, self.page_pattern, "int")

    def prices(self, headings: Column) -> Column:
        """Extract a ``(currency, price)`` struct from each heading that contains a currency code.

        Only the amount after the code is parsed, so room counts and areas never end up in the
        price. The price is null if no amount follows the code, as in ``CHF on request``.
        """
        currency_pattern = "|".join(re.escape(currency) for currency in self.currencies)
        price_pattern = rf"(?:{currency_pattern})\p{{IsWhite_Space}}*+{_AMOUNT}"

        def extract_price_text(heading: Column) -> Column:
            return coalesce(
                *(
                    regexp_substr(heading, lit(pattern))
                    for pattern in (price_pattern, currency_pattern)
                )
            )

        def parse_price(text: Column) -> Column:
            digits = regexp_replace(text, "[^0-9]", "")
            currency = regexp_extract(text, currency_pattern, 0)
            return struct(
                currency.alias("currency"), digits.try_cast("bigint").alias("price")
            )

        return transform(
            F.filter(
                transform(headings, extract_price_text), lambda text: text.isNotNull()
            ),
            parse_price,
        )


DEFAULT_PORTAL = Portal()


def _extract_numbers(texts: Column, pattern: str, number_type: str) -> Column:
    digits = transform(texts, lambda text: regexp_extract(text, pattern, 1))
    # Each failed cast incurs the cost of a JVM exception, so filter out non-matches first.
    matched = F.filter(digits, lambda text: text != "")
    numbers = transform(matched, lambda text: text.try_cast(number_type))
    return F.filter(numbers, lambda number: number.isNotNull())


def fingerprint(listing_id: Column, price: Column) -> Column:
    """Build the ``<id>-<price>`` change detection key, which changes exactly when a listing is repriced."""
    return concat(
        listing_id.cast("string"), lit("-"), coalesce(price.cast("string"), lit(""))
    )
