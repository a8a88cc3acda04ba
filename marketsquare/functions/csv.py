"""Column expressions for finding record boundaries in CSV text.

Spark's CSV reader applies a single header to all files in a read and cannot split files with multiline fields, so
the directory readers use these expressions to split the text into records and pass them to Spark's parser one at a
time. A quote opens a quoted field only at the start of a field. Repeated groups are possessive to keep matching linear
and avoid JVM stack overflows; the character classes inside them are greedy, which Java matches several times faster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_IN_QUOTES = r'(?:[^"]+|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_STRAY_QUOTE = r'(?<=[^,\n])"'
_RECORD_PIECE = rf'(?:[^"\r\n]+|{_OPENING_QUOTE}{_IN_QUOTES}"?|"|\r(?!\n))'

_RECORD = rf"{_RECORD_PIECE}++"
_REST_OF_RECORD = rf'\A{_IN_QUOTES}"?{_RECORD_PIECE}*+(?:\r?\n)?'
_ENDS_IN_QUOTES = rf'\A(?:[^"]+|{_OPENING_QUOTE}{_IN_QUOTES}"|{_STRAY_QUOTE})*+"'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by ``split_records``, or null, without scanning the remaining text."""
    return F.regexp_substr(text, F.lit(_RECORD))


def quote(text: Column) -> Column:
    """Format text as a CSV field, quoting and escaping it only when needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)


def ends_in_quotes(text: Column, starts_in_quotes: bool) -> Column:
    """Check whether a block of complete lines ends inside a quoted field."""
    return (F.concat(F.lit('"'), text) if starts_in_quotes else text).rlike(
        _ENDS_IN_QUOTES
    )


def rest_of_record(text: Column) -> Column:
    """Return the remainder of the current record from text that starts inside a quoted field."""
    return F.regexp_extract(text, _REST_OF_RECORD, 0)
