"""Safe re-evaluation of recorded calculator calls (no ``eval``).

An expression is evaluable when, after removing commas, it is plain
arithmetic over numbers with + - * / and parentheses (no ``**``), or a
quoted string followed by ``.count(<quoted string>)``.  Arithmetic uses
true division.  Anything else, or a failing evaluation, gives None.
"""

from __future__ import annotations

import ast
import math
import re

import numpy as np

_ARITH_CHARS = re.compile(r"^[0-9\s+\-*/.()]+$")
_COUNT = re.compile(r"""^\s*(['"])(.*?)\1\s*\.count\(\s*(['"])(.*?)\3\s*\)\s*$""", re.S)


def _arith(node):
    if isinstance(node, ast.Expression):
        return _arith(node.body)
    if isinstance(node, ast.Constant) and isinstance(node.value, (int, float)) \
            and not isinstance(node.value, bool):
        return node.value
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.UAdd, ast.USub)):
        v = _arith(node.operand)
        return v if isinstance(node.op, ast.UAdd) else -v
    if isinstance(node, ast.BinOp) and isinstance(node.op, (ast.Add, ast.Sub, ast.Mult, ast.Div)):
        a, b = _arith(node.left), _arith(node.right)
        if isinstance(node.op, ast.Add):
            return a + b
        if isinstance(node.op, ast.Sub):
            return a - b
        if isinstance(node.op, ast.Mult):
            return a * b
        return a / b
    raise ValueError("not arithmetic")


def result(expr: str | None) -> int | float | None:
    """The exact value: an integer for counts and for arithmetic on integers
    without division, else a float.  None if it can't be evaluated."""
    if expr is None:
        return None
    e = expr.replace(",", "")
    m = _COUNT.match(e)
    if m:
        return m.group(2).count(m.group(4))
    if "**" in e or not _ARITH_CHARS.match(e):
        return None
    try:
        v = _arith(ast.parse(e.strip(), mode="eval"))
        return v if math.isfinite(float(v)) else None
    except (SyntaxError, ValueError, ZeroDivisionError, OverflowError, RecursionError):
        return None


def evaluate(expr: str | None) -> float | None:
    value = result(expr)
    return None if value is None else float(value)


def as_text(value: int | float) -> str:
    """An integer as it is; a float as the shortest decimal with a point that
    reads back as the same number."""
    return str(value) if isinstance(value, int) else np.format_float_positional(value, trim="0")


def as_number(text: str | None) -> float | None:
    if text is None:
        return None
    try:
        v = float(text.replace(",", "").strip())
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def close(a: float | None, b: float | None, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return False
    return abs(a - b) <= rel * max(abs(a), abs(b)) or a == b
