"""Column expressions for move notation, turn keys, declared lengths and handles.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that count as well-formed moves, matched against the whole token and
# case-sensitively: SAN (optional piece letter, origin file, origin rank, "x" or
# "-", target square, promotion letter in either case with optional "="),
# castling with the letter O or the digit zero, each optionally ending in one "+"
# or "#"; or one of the null moves "--", "Z0", "0000", "@@@@".
SAN_FORM = (
    r"\A(?:(?:[NBKRQ]?[a-h]?[1-8]?[-x]?[a-h][1-8](?:=?[nbrqkNBRQK])?"
    r"|O-O|O-O-O|0-0|0-0-0)[+#]?|--|Z0|0000|@@@@)\z"
)
# Coordinate notation: origin square, target square, optional lower-case promotion letter.
UCI_FORM = r"\A[a-h][1-8][a-h][1-8][qrbnk]?\z"
# A declared length that can be read: optional sign, digits, optional fraction,
# with surrounding white space ignored. Group 1 is the whole-number part.
PLY_COUNT_FORM = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z"

MAX_TURNS_PER_SIDE = 200
# Wide-table turn columns in playing order: W1, B1, W2, B2, …, W200, B200.
TURN_KEYS = [f"{side}{n}" for n in range(1, MAX_TURNS_PER_SIDE + 1) for side in ("W", "B")]


def turn_key(ply: Column) -> Column:
    """'W' for odd plies and 'B' for even ones, followed by the move number."""
    return F.when(ply.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(ply % 2 == 1, F.lit("W")).otherwise(F.lit("B")), ((ply + 1) / 2).cast("int").cast("string"))
    )


def move_number(ply: Column) -> Column:
    return ((ply + 1) / 2).cast("int")


def ply_count(raw: Column) -> Column:
    """The declared length as a whole number (fractions truncated toward zero), or NULL."""
    digits = F.regexp_extract(raw, PLY_COUNT_FORM, 1)
    return F.when(raw.rlike(PLY_COUNT_FORM), digits.try_cast("bigint"))


def is_well_formed_san(token: Column) -> Column:
    return token.rlike(SAN_FORM)


def is_well_formed_uci(token: Column) -> Column:
    return token.rlike(UCI_FORM)


def trimmed(text: Column) -> Column:
    """Text with surrounding (Unicode) white space removed."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def player_handle(raw: Column) -> Column:
    """A handle compared without case or surrounding white space; NULL if nothing is left."""
    h = F.lower(trimmed(raw))
    return F.when(h != "", h)
