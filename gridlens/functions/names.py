"""Dataset-name parsing and name filters.

Dataset names follow ``scope:project.number.process.step.format.tags_tidN_00``.
Parsing is pure column arithmetic (split, element access, regular expressions),
so it stays inside generated code; a missing part is NULL, never empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.exprs import col, empty_to_null

# Words that mark a non-physics dataset (debug, scout, trigger and calibration runs).
UNCLEAN_WORDS = ("debug", "scout", "hlt", "calibration")
# Users and processing types of the automated test robots.
ROBOT_USERS = ("artprod", "gangarbt")
ROBOT_PROCESSING_PREFIX = "gangarobot"


def is_phys(name: Column | str) -> Column:
    """Monte-Carlo or real-data datasets: names starting with mc or data."""
    c = col(name)
    return c.startswith("mc") | c.startswith("data")


def is_daod(name: Column | str) -> Column:
    """Physics datasets in a derived (DAOD) format."""
    c = col(name)
    return is_phys(c) & c.contains(".DAOD")


def is_clean(name: Column | str, words=UNCLEAN_WORDS) -> Column:
    """True when the name holds none of ``words``."""
    c = col(name)
    cond = F.lit(True)
    for w in words:
        cond = cond & ~c.contains(w)
    return cond


def is_human(username: Column | str, processingtype: Column | str) -> Column:
    """False for the test robots' users and processing types."""
    u, p = col(username), col(processingtype)
    return ~u.isin(*ROBOT_USERS) & ~p.startswith(ROBOT_PROCESSING_PREFIX)


def dataset_fields(name: Column | str, digits: str = "keep") -> dict[str, Column]:
    """Columns parsed from a dataset name.

    ``digits='keep'`` removes digits from the format field; ``'dash'`` turns each digit
    into ``-`` and trims ``-`` from both ends.
    """
    n = col(name)
    has_colon = n.contains(":")
    base = F.substring_index(n, ":", -1)
    fields = F.split(base, r"\.")
    scope = F.when(has_colon, F.substring_index(n, ":", 1)).otherwise(F.get(F.split(n, r"\."), 0))
    project = F.when(has_colon, F.regexp_extract(n, r"^(.*):", 1))
    fmt_raw = F.get(fields, 4)
    if digits == "dash":
        fmt = F.btrim(F.regexp_replace(fmt_raw, "[0-9]", "-"), F.lit("-"))
    else:
        fmt = F.regexp_replace(fmt_raw, "[0-9]", "")
    fmt = empty_to_null(fmt)
    fmt_tokens = F.split(fmt, "_")
    tid = empty_to_null(F.regexp_extract(n, r".*_(tid.*)$", 1))
    tail = F.substring_index(n, ".", -1)
    tags = F.when(tail.contains("_tid"), F.regexp_extract(tail, r"^(.*)_tid", 1))
    return {
        "scope": empty_to_null(scope),
        "input_project": empty_to_null(project),
        "n_dataset": empty_to_null(F.get(fields, 1)),
        "process_desc": empty_to_null(F.get(fields, 2)),
        "prod_step": empty_to_null(F.get(fields, 3)),
        "input_format": fmt,
        "input_format_short": empty_to_null(F.get(fmt_tokens, 0)),
        "input_format_desc": empty_to_null(F.get(fmt_tokens, 1)),
        "process_tags": empty_to_null(tags),
        "tid": tid,
    }


def format_short_with_digits(name: Column | str) -> Column:
    """First ``_`` token of the format field, digits kept."""
    fields = F.split(F.substring_index(col(name), ":", -1), r"\.")
    return empty_to_null(F.get(F.split(F.get(fields, 4), "_"), 0))
