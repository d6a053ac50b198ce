"""Build Spark SQL expressions from Python values."""

from collections.abc import Iterable, Mapping


def quote(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_literal(value: float | None) -> str:
    """Return ``value`` as an exact double literal. ``None`` becomes null."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals. Evaluates to null if ``value`` is null."""
    return f"({value} IN ({', '.join(map(quote, choices))}))"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from a mapping of conditions to results. The first true condition applies."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def map_lookup(key: str, mapping: Mapping[str, str] | Mapping[int, str]) -> str:
    """Look up the ``key`` expression in ``mapping``, returning null if there is no match."""
    return case_when(
        {
            f"string({key}) = {quote(str(map_key))}": quote(text)
            for map_key, text in mapping.items()
        }
    )


def struct(**fields: str) -> str:
    """Build a struct from the named expressions."""
    return f"named_struct({', '.join(f'{quote(name)}, {value}' for name, value in fields.items())})"


def array(elements: Iterable[str]) -> str:
    """Build an array from the expressions."""
    return f"array({', '.join(elements)})"
