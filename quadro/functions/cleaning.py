"""Scalar cleaning functions.

Every function takes and returns a Spark ``Column`` built only from built-in
expressions, so they run inside whole-stage code generation.  All are NULL in,
NULL out.  Strict parsers fail the query on bad text through ``raise_error``
rather than relying on the session's ANSI setting, so their behaviour does not
depend on how the caller configured Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The white-space characters collapsed in names: space, tab, LF, CR, FF and VT.
# The no-break space and other Unicode spaces are deliberately not included.
NAME_WHITESPACE = "[ \\t\\n\\r\\f\\x0B]+"

# Document patterns for foreign partners: six nines in a row anywhere in the
# digits (for people), or digits that are exactly fourteen nines.
SIX_NINES = "999999"
FOURTEEN_NINES = "99999999999999"
PERSON_TYPE = 2

# Size code of the companies the target flag looks for.
TARGET_SIZE_CODE = "03"

# The registry's home time zone.
REGISTRY_TIME_ZONE = "America/Sao_Paulo"

# A decimal number once thousands dots are removed and the comma became a point.
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z"
# An integer with optional sign and leading zeros, surrounded by optional white space.
INTEGER_TEXT = "^\\s*[+-]?[0-9]+\\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other spaces stay)."""
    return F.trim(_col(c), F.lit(" "))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim U+0020 spaces; what is left empty becomes NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def normalize_name(c: ColumnOrName) -> Column:
    """Collapse each white-space run to one space and upper-case, untrimmed."""
    return F.upper(F.regexp_replace(_col(c), NAME_WHITESPACE, " "))


def lenient_int(c: ColumnOrName) -> Column:
    """Keep digits and '-', then read a 32-bit integer; NULL when that fails."""
    return _try_int(F.regexp_replace(_col(c), "[^0-9-]", ""))


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, or a query failure naming the raw value when it could not be parsed."""
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def strict_int(c: ColumnOrName, strict: bool = True) -> Column:
    """Read an integer with surrounding white space ignored and no other cleaning.

    Strict mode fails the query on text that is not an integer; lenient mode
    gives NULL.
    """
    raw = _col(c)
    text = F.regexp_replace(raw, "^\\s+|\\s+$", "")
    parsed = F.when(raw.rlike(INTEGER_TEXT), _try_int(text))
    return _strict(parsed, raw, "an integer") if strict else parsed


def locale_number(c: ColumnOrName, strict: bool = True) -> Column:
    """Read ``1.234,56`` as 1234.56: every dot is a thousands separator, the comma the decimal mark."""
    raw = _col(c)
    text = F.trim(F.translate(F.translate(raw, ".", ""), ",", "."))
    parsed = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return _strict(parsed, raw, "a number") if strict else parsed


def is_decimal_amount(c: ColumnOrName) -> Column:
    """True when ``locale_number`` can read the value (NULL for NULL)."""
    text = F.trim(F.translate(F.translate(_col(c), ".", ""), ",", "."))
    return text.rlike(DECIMAL_NUMBER)


def clean_document(c: ColumnOrName) -> Column:
    """Keep only ASCII digits and the mask character '*'; may give the empty string."""
    return F.regexp_replace(_col(c), "[^0-9*]", "")


def digits_only(c: ColumnOrName) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def has_six_nines(c: ColumnOrName) -> Column:
    """True when the digits hold six nines in a row anywhere."""
    return digits_only(c).contains(SIX_NINES)


def all_fourteen_nines(c: ColumnOrName) -> Column:
    """True when the digits are exactly fourteen nines."""
    return digits_only(c) == F.lit(FOURTEEN_NINES)


def is_foreign(tipo_socio: ColumnOrName, documento_socio: ColumnOrName) -> Column:
    """A person (type 2) whose digits hold six nines in a row, or any partner whose
    digits are exactly fourteen nines.  Three-valued: NULL inputs can give NULL."""
    digits = digits_only(documento_socio)
    return ((_col(tipo_socio) == F.lit(PERSON_TYPE)) & digits.contains(SIX_NINES)) | (
        digits == F.lit(FOURTEEN_NINES)
    )


def is_target(cod_porte: ColumnOrName, qtde_socios: ColumnOrName) -> Column:
    """Size code '03' and more than one partner, in three-valued logic."""
    return (_col(cod_porte) == F.lit(TARGET_SIZE_CODE)) & (_col(qtde_socios) > F.lit(1))


def local_wall_clock(c: ColumnOrName, zone: str = REGISTRY_TIME_ZONE) -> Column:
    """The wall-clock time in ``zone`` at an instant, as a timestamp without time zone.

    The instant is first spelled as UTC wall-clock time from its epoch
    microseconds, then converted from UTC to ``zone``; the session time zone
    never enters, and UTC has no ambiguous local times.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_clock = F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock)


def load_time_literal(epoch_micros: int) -> Column:
    """A fixed load instant from microseconds since the epoch, independent of time zones."""
    return F.timestamp_micros(F.lit(epoch_micros))
