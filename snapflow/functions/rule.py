"""Define a scalar rule once for use in both the DataFrame API and SQL."""

from __future__ import annotations

import functools
import inspect
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule:
    """A SQL expression with typed parameters.

    Arguments are column names or SQL expressions. ``rule(...)`` returns a Column, ``rule.sql(...)`` returns SQL to
    embed in a larger expression, and ``rule.definition()`` returns the DDL that registers the rule as a SQL function.
    """

    def __init__(self, body: Callable[..., str], types: tuple[str, ...]):
        functools.update_wrapper(self, body)
        self._body = body
        self.parameters = dict(
            zip(inspect.signature(body).parameters, types, strict=True)
        )

    def __call__(self, *arguments: str) -> Column:
        return F.expr(self.sql(*arguments))

    def sql(self, *arguments: str) -> str:
        operands = (
            arg if re.fullmatch(r"[\w.]+", arg) else f"({arg})" for arg in arguments
        )
        return f"({self._body(*operands)})"

    def definition(self) -> str:
        signature = ", ".join(
            f"{name} {data_type}" for name, data_type in self.parameters.items()
        )
        body = self._body(*self.parameters)
        return f"CREATE OR REPLACE TEMPORARY FUNCTION {self._body.__name__}({signature}) RETURN {body}"


def rule(*types: str) -> Callable[[Callable[..., str]], Rule]:
    """Return a decorator that wraps a SQL expression builder in a :class:`Rule` with the given parameter types."""
    return lambda body: Rule(body, types)


def quoted(*values: str) -> str:
    """Format values as comma-separated SQL string literals, escaping braces to prevent ``${name}`` substitution."""
    return ", ".join(
        "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'" for value in values
    )
