"""Dates kept as text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: Column | str, pattern: str = "yyyy-MM-dd", lenient: bool = True) -> Column:
    """Read ``text`` as a calendar day in ``pattern``.

    Leniently (the default), other layouts (``DD/MM/YYYY``), empty text,
    ``n/a`` and impossible days such as 2020-02-30 give NULL, so one bad row
    never stops a job; strictly, they raise an error under ANSI mode. A day has
    exactly as many digits as ``pattern`` has letters.
    """
    c = F.col(text) if isinstance(text, str) else text
    if not lenient:
        return F.to_date(c, pattern)
    digits = re.sub("[A-Za-z]", "[0-9]", pattern.replace(".", r"\."))
    return F.when(c.rlike(rf"\A{digits}\z"), F.try_to_date(c, pattern))
