"""Scoring requests: JSON bodies of the form `{"features": [19 numbers]}`."""

import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rotorlens.functions.expressions import evaluate_once, text_literal
from rotorlens.vocabulary import FEATURES

# Fast path for nearly all requests: a `features` array of numbers, plus optional scalar or flat array members.
_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = rf"{_WHITESPACE}-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_WHITESPACE}"
_UNESCAPED = r'[^"\\\x00-\x1f]'
_STRING = rf'"(?:{_UNESCAPED}++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"'
_SCALAR = rf"(?>{_NUMBER}|{_WHITESPACE}(?:{_STRING}|true|false|null){_WHITESPACE})"
_FLAT_VALUE = rf"(?>{_SCALAR}|{_WHITESPACE}\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_WHITESPACE})\]{_WHITESPACE})"
_OTHER_MEMBER = (
    rf'{_WHITESPACE}(?!"features")"{_UNESCAPED}*+"{_WHITESPACE}:{_FLAT_VALUE}'
)
_FEATURES_MEMBER = rf'{_WHITESPACE}"features"{_WHITESPACE}:{_WHITESPACE}\[({_NUMBER}(?:,{_NUMBER})*+)\]{_WHITESPACE}'
_SIMPLE_BODY_PATTERN = rf"\A{_WHITESPACE}\{{(?:{_OTHER_MEMBER},)*+{_FEATURES_MEMBER}(?:,{_OTHER_MEMBER})*+\}}{_WHITESPACE}\z"

_BRACKET_OR_TEXT = re.compile(
    r'[][{}]|(?:"(?:[^"\\]++|\\.?)*+"?|[^][{}"]++)++', re.DOTALL
)

_IS_ACCEPTED = f"n_features = {len(FEATURES)}"


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_strict_json(text: str) -> object:
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _strip_nested_values(body: str) -> str:
    """Validate containers innermost first, without recursion, replacing those more than two levels deep with `[]`."""
    stack: list[list[str]] = [[]]
    for token in _BRACKET_OR_TEXT.findall(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            _parse_strict_json(container_json := "".join(stack.pop()))
            stack[-1].append(container_json if len(stack) <= 2 else "[]")
    if len(stack) > 1:
        raise ValueError("A bracket is never closed.")
    return "".join(stack[0])


def _strict_features(body: str) -> list[float] | None:
    try:
        try:
            document = _parse_strict_json(body)
        except RecursionError:
            document = _parse_strict_json(_strip_nested_values(body))
    except ValueError:
        return None
    values = document.get("features") if isinstance(document, dict) else None
    if isinstance(values, list) and all(
        isinstance(value, float) and math.isfinite(value) for value in values
    ):
        return values
    return None


def _parse_bodies_fallback(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_strict_features(body) if body else None for body in bodies.to_pylist()],
        pa.list_(pa.float64()),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `n_features`, a `status` (success, wrong_count or malformed) and the 19 feature columns, null on failure.

    Only rejected requests keep their `body`, since it is the only record of what they contained.

    Simple bodies are parsed in the JVM. The rest fall back to a strict JSON parser, which is
    needed because `from_json` accepts trailing text, and an invalid member that follows a valid
    one with the same key.
    """
    fast_path_expr = f"regexp_extract(body, {text_literal(_SIMPLE_BODY_PATTERN)})"
    features_expr = (
        "if(listed != '', CAST(split(listed, ',') AS array<double>), unusual)"
    )
    has_overflow = "greatest(array_max(numbers), -array_min(numbers)) = double('inf')"
    fallback_udf = arrow_udf(_parse_bodies_fallback, "array<double>")
    return (
        requests.selectExpr("*", f"{evaluate_once(fast_path_expr)} AS listed")
        .withColumn("unusual", fallback_udf(expr("if(listed != '', null, body)")))
        .selectExpr("*", f"{evaluate_once(features_expr)} AS numbers")
        .selectExpr("*", f"if({has_overflow}, null, array_size(numbers)) AS n_features")
        .selectExpr(
            *(name for name in requests.columns if name != "body"),
            f"if({_IS_ACCEPTED}, null, body) AS body",
            "n_features",
            f"""CASE WHEN n_features IS NULL THEN 'malformed'
                     WHEN {_IS_ACCEPTED} THEN 'success'
                     ELSE 'wrong_count' END AS status""",
            *(
                f"if({_IS_ACCEPTED}, get(numbers, {i}), null) AS {name}"
                for i, name in enumerate(FEATURES)
            ),
        )
    )
