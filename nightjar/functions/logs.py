"""Line grammars of the job machines: console transcripts, cron system log,
schedule files and console file names.  All are built-in regex expressions,
evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    """Regex group ``idx`` of ``c``, null when the pattern does not match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, idx))


# --- console transcripts -----------------------------------------------------

FENCE = r"^\*\*\*$"
# optional '(env) ', then '[user@host dir]', then '$' or '#', a space, the command
PROMPT = r"^(?:\(\w+\) )?\[[^\]\s@]+@[^\]\s]+ [^\]]*\][$#] (.+)$"
WINDOW = r"^(\d{4}-\d{2}-\d{2}) \|\| (\d{4}-\d{2}-\d{2})$"
STEP_MARK = "✔ "
# a name ending in Error, Exception or Interrupt, then end of line or ': message'
ERROR = r"^((?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt))(?:$|: (.*)$)"
HTTP_CODE = r"HTTP error: (\d{3})"
# the step mark a job prints once its file reached the cloud
UPLOAD_MARK = "выгружено в облако"

# a traceback's frame, 'FILE in FUNCTION' with or without '(arguments)', and its arrow
# at the running line, '--> 120 ...'
FRAME = r"(?s)^([/~].*?) in (?:<module>|[\p{L}\p{N}_]+)(?:\(.*\))?$"
ARROW = r"(?s)^-+> ([0-9]+)(?:[ \t].*)?$"


def console_text(line) -> Column:
    """A console line without its trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def line_kind(text: Column) -> Column:
    """Kind of a console line: fence, prompt, window, step, error or other."""
    return (F.when(text.rlike(FENCE), "fence")
            .when(text.rlike(PROMPT), "prompt")
            .when(text.rlike(WINDOW), "window")
            .when(text.startswith(STEP_MARK), "step")
            .when(text.rlike(ERROR), "error")
            .otherwise("other"))


def console_fields(text: Column, kind: Column) -> dict[str, Column]:
    """Typed fields of a console line, each null unless the kind matches."""
    is_error = kind == "error"
    return {
        "command": F.when(kind == "prompt", F.regexp_extract(text, PROMPT, 1)),
        "date_start": F.when(kind == "window", F.try_to_date(F.regexp_extract(text, WINDOW, 1), "yyyy-MM-dd")),
        "date_end": F.when(kind == "window", F.try_to_date(F.regexp_extract(text, WINDOW, 2), "yyyy-MM-dd")),
        "step": F.when(kind == "step", F.substring(text, len(STEP_MARK) + 1, 1 << 30)),
        "error_class": F.when(is_error, F.regexp_extract(text, ERROR, 1)),
        "message": F.when(is_error & text.rlike(r"^(?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt): "),
                          F.regexp_extract(text, ERROR, 2)),
        "code": F.when(is_error & text.rlike(HTTP_CODE),
                       F.regexp_extract(text, HTTP_CODE, 1).try_cast("int")),
    }


# console files are named '/var/log/bi/<host>/<job>/<YYYYmmdd_HHMMSS>.log'
CONSOLE_FILE = r"^.*/([^/]+)/([^/]+)/(\d{8}_\d{6})\.log$"


def console_file_host(path) -> Column:
    return _group(_col(path), CONSOLE_FILE, 1)


def console_file_job(path) -> Column:
    return _group(_col(path), CONSOLE_FILE, 2)


def console_file_start(path) -> Column:
    """Start time of the run written in a console file's name.  Once the shape is
    checked, its digits have a fixed place after the last slash."""
    stamp = F.substring_index(_col(path), "/", -1)

    def digits(pos, n):
        return F.substring(stamp, pos, n).try_cast("int")

    sec = digits(14, 2)
    ts = F.try_make_timestamp_ntz(digits(1, 4), digits(5, 2), digits(7, 2),
                                  digits(10, 2), digits(12, 2), sec)
    return F.when(_col(path).rlike(CONSOLE_FILE) & (sec < 60), ts)


# --- cron system log ---------------------------------------------------------

# English month abbreviations, January first
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
CRON_LINE = r"^(" + "|".join(MONTHS) + r") ( \d|\d{2}) (\d{2}):(\d{2}):(\d{2}) (\S+) CRON\[(\d+)\]: "
CRON_CMD = CRON_LINE + r"\(([^)]*)\) CMD \((.*)\)$"


# Groups of a matched line are written out between these separators, so one
# regex pass yields all of them; the character does not occur in syslog text.
CRON_SEP = "\u0001"


def cron_launch_match(line) -> Column:
    """One regex pass over a cron log line: for a 'CMD' line, its nine groups
    each preceded by ``CRON_SEP``; any other line comes back unchanged."""
    replacement = "".join(f"{CRON_SEP}${i}" for i in range(1, 10))
    return F.regexp_replace(_col(line), CRON_CMD, replacement)


def cron_launch_parts(line, match) -> Column:
    """The nine groups of a 'CMD' line as an array, null for other lines.

    ``match`` is ``cron_launch_match(line)``; it differs from the line exactly
    when the line matched, because the literal text of the line is replaced.
    """
    m = _col(match)
    return F.when(m != _col(line), F.split(F.substring(m, 2, 1 << 30), CRON_SEP, 9))


def _syslog_time(month: Column, day: Column, hour: Column, minute: Column, second: Column, received_at) -> Column:
    """Time of a system log line from its five texts; null if there is none."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month).cast("int")
    recv = _col(received_at)
    year = F.year(recv) - F.when(month > F.month(recv), 1).otherwise(0)
    second = second.try_cast("int")
    at = F.try_make_timestamp_ntz(year, month, F.trim(day).try_cast("int"), hour.try_cast("int"), minute.try_cast("int"), second)
    return F.when(second < 60, at)


def cron_line_fields(line, received_at) -> dict[str, Column]:
    """Host and time of any line of the cron daemon, both null for other lines.
    Once the shape is checked, the time has a fixed place."""
    text = _col(line)
    ok = text.rlike(CRON_LINE)
    at = _syslog_time(*(F.substring(text, pos, n) for pos, n in ((1, 3), (5, 2), (8, 2), (11, 2), (14, 2))), received_at)
    return {"host": F.when(ok, F.substring_index(F.substring(text, 17, 1 << 30), " ", 1)), "at": F.when(ok, at)}


def cron_launch_fields(parts, received_at) -> dict[str, Column]:
    """Fields of a cron 'CMD' line from ``cron_launch_parts``; ``fired_at``
    is null for any other line.

    The syslog line carries no year: it is the year of ``received_at``, less
    one when the line's month is later than the month it was received in.
    """
    p = _col(parts)

    def part(i):
        return p[i - 1]

    return {
        "host": part(6),
        "fired_at": _syslog_time(*(part(i) for i in range(1, 6)), received_at),
        "pid": part(7).try_cast("int"),
        "user": part(8),
        "command": part(9),
    }


# --- schedule files ----------------------------------------------------------

SCHEDULE_FIELDS = ("minute", "hour", "day_of_month", "month", "day_of_week")
# allowed range of each plain-integer field
FIELD_RANGES = {"minute": (0, 59), "hour": (0, 23), "day_of_month": (1, 31),
                "month": (1, 12), "day_of_week": (0, 6)}
ENTRY_REST = r"^[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+(.*)$"


def schedule_tokens(line) -> Column:
    """Tokens of a schedule line: split on runs of blanks and tabs after trimming."""
    trimmed = F.regexp_replace(_col(line), r"^[ \t]+|[ \t]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t]+"))


def schedule_command(line) -> Column:
    """Text after the fifth field, trimmed, inner spacing kept."""
    trimmed = F.regexp_replace(_col(line), r"^[ \t]+|[ \t]+$", "")
    return F.regexp_extract(trimmed, ENTRY_REST, 1)


def field_ok(token: Column, name: str) -> Column:
    """A field is '*' or an unsigned integer within the field's range."""
    lo, hi = FIELD_RANGES[name]
    value = token.try_cast("int")
    return (token == "*") | (token.rlike(r"^\d+$") & value.between(lo, hi))
