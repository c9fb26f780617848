"""The bitwise majority of a window of 64-bit hashes, in built-in functions.

Counting each of the 64 bits apart would take 64 additions per hash. Carry-save adders count all
of them at once, with five bit operations per hash, and compile to straight-line code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_VOTES = 63


def with_bitwise_majority(rows: DataFrame, hashes: str, name: str) -> DataFrame:
    """Replace ``hashes``, an array of up to ``MAX_VOTES``, by the bits set in over half of them."""
    others = [column for column in rows.columns if column != hashes]
    # Missing votes are all zeros and all ones in turn, so that they cancel out.
    votes = [f"coalesce(get({hashes}, {at}), {-(at % 2)}L)" for at in range(MAX_VOTES)]

    # digits[k] holds terms worth 2**k votes. A majority of 63 votes is a count with 32 in it.
    digits: list[list[str]] = [votes, *([] for _ in range(MAX_VOTES.bit_length() - 1))]
    while not digits[-1]:
        digits = _carry_save_add(digits)
        names = [
            [f"_digit_{k}_{i}" for i in range(len(terms))]
            for k, terms in enumerate(digits)
        ]
        named = zip(sum(digits, []), sum(names, []), strict=True)
        rows = rows.selectExpr(
            *others, *(f"{term} AS {alias}" for term, alias in named)
        )
        digits = names
    return rows.selectExpr(*others, f"{digits[-1][0]} AS {name}")


def _carry_save_add(digits: list[list[str]]) -> list[list[str]]:
    added: list[list[str]] = [[] for _ in digits]
    for k, terms in enumerate(digits):
        while len(terms) >= 3:
            a, b, c, *terms = terms
            added[k].append(f"({a} ^ {b}) ^ {c}")
            added[k + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
        added[k].extend(terms)
    return added
