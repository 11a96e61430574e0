"""Column expressions used across the library.

Every function here builds a native Spark ``Column``; nothing runs in Python per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mempulse.schemas import FEATURE_CLASSES, KIND_PRECEDENCE, KINDS

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"

# Display names of the kinds on the dashboard; any other kind is shown as written.
KIND_LABELS = {
    "pubkeyhash": "Standard",
    "nulldata": "Null Data",
    "scripthash": "Script Hash",
    "pubkey": "Public Key",
    "multisig": "Multisignature",
    "nonstandard": "Nonstandard",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- identity


def tx_id(raw: Column | str) -> Column:
    """Transaction id: SHA-256 of the SHA-256 digest of the serialized transaction (32 bytes)."""
    return F.unhex(F.sha2(F.unhex(F.sha2(_col(raw), 256)), 256))


def display_hex(hash_bytes: Column | str) -> Column:
    """Display form of a hash: lower-case hex of its bytes in reverse order.

    The hex digits are reversed in pairs; ``reverse`` on binary would reverse UTF-8 characters.
    """
    pairs = F.regexp_extract_all(F.lower(F.hex(_col(hash_bytes))), F.lit("(..)"), 1)
    return F.array_join(F.reverse(pairs), "")


def byte_size(raw: Column | str) -> Column:
    return F.length(_col(raw)).cast("int")


# --------------------------------------------------------------------------- time


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in whole microseconds for two ``timestamp_ntz`` values.

    The day-time interval is converted through a decimal, which is exact and independent of
    the session time zone (unlike ``timestampdiff`` or casts to ``timestamp``).
    """
    interval = _col(end) - _col(start)
    return (interval.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def epoch_us(ts: str) -> Column:
    """Microseconds since 1970 on the observer's clock."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def micros_to_seconds(us: Column | str) -> Column:
    return _col(us).cast("double") / F.lit(1_000_000.0)


_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def decimal_text_to_double(text: Column | str) -> Column:
    """A double from text that is a decimal number and nothing else; otherwise NULL."""
    return F.when(_col(text).rlike(_DECIMAL), _col(text).try_cast("double"))


def utc_text_to_ntz(text: Column | str) -> Column:
    """Parse ISO-8601 text (``...Z``) to a ``timestamp_ntz`` in UTC; NULL when unparsable."""
    whole = _col(text).rlike(_ISO_INSTANT)
    instant = F.when(whole, F.try_to_timestamp(_col(text)))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def format_timestamp(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, followed by ``.ffffff`` only when the microseconds are not zero."""
    c = _col(ts)
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))


# --------------------------------------------------------------------------- scripts


def _byte_at(b: Column, pos: int) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` (negative counts from the end)."""
    return F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("int")


def _starts(b: Column, hex_prefix: str) -> Column:
    n = len(hex_prefix) // 2
    return F.substring(b, 1, n) == F.lit(bytes.fromhex(hex_prefix))


def _ends(b: Column, hex_suffix: str) -> Column:
    n = len(hex_suffix) // 2
    return F.substring(b, -n, n) == F.lit(bytes.fromhex(hex_suffix))


# A public key push: 0x21 and a 33-byte key, or 0x41 and a 65-byte key (on lower-case hex).
_KEY_HEX = "(21[0-9a-f]{66}|41[0-9a-f]{130})"
# The bounded repeat also bounds the regex engine's recursion on very long scripts.
_MULTISIG_HEX = f"^(5[1-9a-f]|60){_KEY_HEX}{{1,16}}(5[1-9a-f]|60)ae$"


def script_class(script: Column | str) -> Column:
    """Standard class of an output script, matched on its whole byte string.

    pubkeyhash ``76 a9 14 <20> 88 ac``; scripthash ``a9 14 <20> 87``; pubkey ``21 <33> ac`` or
    ``41 <65> ac``; multisig ``<m in 51..60> <keys> <50+nkeys> ae``; nulldata ``6a`` followed by
    nothing or by exactly one push ending the script; anything else is nonstandard.
    """
    s = _col(script)
    n = F.length(s)
    pubkeyhash = (n == 25) & _starts(s, "76a914") & _ends(s, "88ac")
    scripthash = (n == 23) & _starts(s, "a914") & _ends(s, "87")
    pubkey = (((n == 35) & _starts(s, "21")) | ((n == 67) & _starts(s, "41"))) & _ends(s, "ac")
    second = _byte_at(s, 2)
    nulldata = _starts(s, "6a") & (
        (n == 1)
        | ((second >= 1) & (second <= 0x4B) & (n == second + 2))
        | ((second == 0x4C) & (n >= 3) & (n == _byte_at(s, 3) + 3))
    )
    h = F.lower(F.hex(s))
    keys = F.regexp_extract_all(
        F.substring(h, 3, F.greatest(n * 2 - 6, F.lit(0))), F.lit(_KEY_HEX), 0
    )
    multisig = (
        _ends(s, "ae")
        & h.rlike(_MULTISIG_HEX)
        & (_byte_at(s, -2) == F.size(keys) + 0x50)
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(pubkeyhash, "pubkeyhash")
        .when(scripthash, "scripthash")
        .when(pubkey, "pubkey")
        .when(nulldata, "nulldata")
        .when(multisig, "multisig")
        .otherwise("nonstandard")
    )


def output_classes(outputs: Column | str) -> Column:
    """The script class of each output, in order."""
    return F.transform(_col(outputs), lambda e: script_class(e["script"]))


def class_counts(classes: Column | str) -> dict[str, Column]:
    """Number of outputs per script class from :func:`output_classes`, one int column for each.

    The classes should be a column of their own, so that they are found once and not per count.
    """
    classes = _col(classes)

    def equals(name: str):
        return lambda k: k == F.lit(name)

    return {c: F.size(F.filter(classes, equals(c))).cast("int") for c in FEATURE_CLASSES}


def dominant_kind(counts: dict[str, Column]) -> Column:
    """Kind implied by output class counts: the first positive class in precedence, else pubkeyhash.

    A NULL count is not positive.
    """
    expr = None
    for c in KIND_PRECEDENCE:
        cond = F.coalesce(counts[c] > 0, F.lit(False))
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr.otherwise(F.lit("pubkeyhash"))


# --------------------------------------------------------------------------- fees


def coin_to_satoshi(fee: Column | str) -> Column:
    """Whole coins (float) to integer satoshis, rounding half away from zero; NULL beyond 64 bits."""
    return F.round(_col(fee) * F.lit(100_000_000.0)).try_cast("long")


# --------------------------------------------------------------------------- histogram


def wait_bucket(us: Column | str, max_us: Column | str, n: int = 50) -> Column:
    """Equal-width bucket of ``us`` over ``[0, max_us)`` in integer arithmetic; ``max_us`` itself
    lands in bucket ``n + 1``."""
    scaled = _col(us).cast("long") * F.lit(n).cast("long")
    return (F.call_function("div", scaled, _col(max_us).cast("long")) + 1).cast("int")


# --------------------------------------------------------------------------- display


def kind_label(kind: Column | str) -> Column:
    """Dashboard name of a kind; other kinds are shown as written and NULL stays NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in KIND_LABELS.items() for x in kv])
    k = _col(kind)
    return F.coalesce(F.try_element_at(mapping, k), k)


def format_wait(seconds: Column | str) -> Column:
    """``<m>m <s>s`` with both parts floored, no padding and no hours (1122.4 -> ``18m 42s``)."""
    s = _col(seconds)
    return F.format_string("%dm %ds", F.floor(s / 60), F.floor(F.pmod(s, F.lit(60.0))))


def size_band(size: Column | str) -> Column:
    """small below 350 bytes, avg below 10,000, large from 10,000; NULL for a NULL size."""
    s = _col(size)
    return (
        F.when(s < 350, "small").when(s < 10000, "avg").when(s >= 10000, "large")
    )


def kind_order(kind: Column | str) -> Column:
    """1-based place of a kind in the declared order; unknown kinds sort after all of them."""
    pos = F.array_position(F.array(*[F.lit(k) for k in KINDS]), _col(kind))
    return F.when(pos > 0, pos).otherwise(F.lit(len(KINDS) + 1))


def rows_to_json(struct_col: Column) -> Column:
    """JSON array of the collected row structs; NULL members are written as ``null``."""
    return F.to_json(F.collect_list(struct_col), {"ignoreNullFields": "false"})
