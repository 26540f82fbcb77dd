"""Expected-statistics leaderboard downloads, landed as one row per CSV line.

Line 1 of each file (``extract_id``) is its header.  Every later non-empty
line (after removing one trailing carriage return) is a data line: it is
split on commas outside double quotes, quotes are removed, and fields are
matched to the header by name.  A line with exactly 14 fields and an integer
``player_id`` is accepted; other lines are rejected and can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names of the leaderboard download, in file order, with their types.
EXPECTED_FIELDS = (
    ("last_name, first_name", "string"), ("player_id", "bigint"), ("year", "int"), ("pa", "int"),
    ("bip", "int"), ("ba", "double"), ("est_ba", "double"), ("slg", "double"), ("est_slg", "double"),
    ("woba", "double"), ("est_woba", "double"), ("barrel_batted_rate", "double"),
    ("hard_hit_percent", "double"), ("sprint_speed", "double"),
)

# A comma followed by an even number of double quotes up to the end of the
# line lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

OUTPUT_COLUMNS = ("extract_id", "line_no", "season", "division", "player_id", "player_name", "year",
                  "pa", "bip", "ba", "est_ba", "slg", "est_slg", "woba", "est_woba",
                  "barrel_batted_rate", "hard_hit_percent", "sprint_speed")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line: split outside quotes, quotes removed."""
    parts = F.split(line, _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, '"', ""))


def _field(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def first_last(name: Column) -> Column:
    """``Last, First`` as ``First Last``, split at the first ``", "``."""
    at = F.instr(name, ", ")
    return F.when(at > 0, F.concat(F.substr(name, at + F.lit(2)), F.lit(" "),
                                   F.substring_index(name, ", ", 1))).otherwise(name)


def split_leaderboard(leaderboard_csv: DataFrame, role: str) -> tuple[DataFrame, DataFrame]:
    """Parse one role's leaderboard lines into ``(accepted, rejected)`` frames.

    ``rejected`` holds ``extract_id, line_no, line`` of every data line that
    was not accepted.
    """
    rows = leaderboard_csv.where(F.col("role") == role)
    text = F.regexp_replace("line", r"\r\z", "")
    headers = (rows.where(F.col("line_no") == 1)
               .select("extract_id", csv_fields(F.regexp_replace(text, "^\ufeff", "")).alias("_header")))
    data = (rows.where((F.col("line_no") > 1) & (text != ""))
            .select("extract_id", "line_no", "season", "division", "line",
                    csv_fields(text).alias("_fields")))
    # One header row per file: a small side that adaptive execution broadcasts.
    data = data.join(headers, "extract_id", "left")
    pid = _field(F.col("_fields"), F.col("_header"), "player_id").try_cast("bigint")
    ok = (F.size("_fields") == len(EXPECTED_FIELDS)) & pid.isNotNull() & F.col("_header").isNotNull()
    data = data.withColumn("_ok", ok)
    typed = {name: _field(F.col("_fields"), F.col("_header"), name).try_cast(t)
             for name, t in EXPECTED_FIELDS[1:]}
    accepted = (data.where("_ok")
                .withColumn("_raw_name", _field(F.col("_fields"), F.col("_header"), EXPECTED_FIELDS[0][0]))
                .select("extract_id", "line_no", "season", "division",
                        typed["player_id"].alias("player_id"),
                        first_last(F.col("_raw_name")).alias("player_name"),
                        *[typed[n].alias(n) for n, _ in EXPECTED_FIELDS[2:]]))
    rejected = data.where(~F.col("_ok")).select("extract_id", "line_no", "line")
    return accepted, rejected


def read_expected_stats(leaderboard_csv: DataFrame, role: str) -> DataFrame:
    """Accepted leaderboard rows of one role (see :func:`split_leaderboard`)."""
    return split_leaderboard(leaderboard_csv, role)[0]
