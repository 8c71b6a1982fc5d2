"""Member file names: ``yyyyMMdd<Table>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business date inside a member name: 8 ASCII digits, one or more ASCII word characters, '.csv'.
BUSINESS_DATE_PATTERN = r"([0-9]{8})[A-Za-z0-9_]+\.csv"


def date_text(member_name: Column) -> Column:
    """The first 8 characters (all of the name when it is shorter)."""
    return F.substring(member_name, 1, 8)


def table_name(member_name: Column) -> Column:
    """The rest of the name after the date, up to its first '.'."""
    return F.substring_index(F.substr(member_name, F.lit(9)), ".", 1)


def business_date(member_name: Column) -> Column:
    """The date text read strictly as a yyyyMMdd calendar date; NULL when it is not a real date."""
    text = date_text(member_name)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def file_name_parts(member_name: Column | str) -> dict[str, Column]:
    member_name = F.col(member_name) if isinstance(member_name, str) else member_name
    bdate = business_date(member_name)
    return {
        "date_text": date_text(member_name),
        "table_name": table_name(member_name),
        "target_name": F.lower(table_name(member_name)),
        "business_date": bdate,
        "valid": bdate.isNotNull(),
    }


def dashed_date(digits: Column) -> Column:
    """``yyyyMMdd`` text written as ``yyyy-MM-dd`` with no calendar check."""
    return F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))


def extract_business_date(member_name: Column | str) -> Column:
    """The leftmost embedded business date as ``yyyy-MM-dd`` text, or NULL."""
    member_name = F.col(member_name) if isinstance(member_name, str) else member_name
    digits = F.regexp_extract(member_name, BUSINESS_DATE_PATTERN, 1)
    return F.when(member_name.rlike(BUSINESS_DATE_PATTERN), dashed_date(digits))
