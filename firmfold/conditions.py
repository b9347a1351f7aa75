"""Rewrite and analyze user-defined SQL conditions on record pairs.

Spark parses and evaluates the conditions. This module only renames their columns and detects
patterns that have a fast path: equalities and array overlaps usable as join keys, edit distance
limits, similarity thresholds and ``startswith``. Anything else remains a generic condition, which
is slower but gives the same result. As in Spark, only literals are case-sensitive.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import accumulate

from firmfold.columns import NAME
from firmfold.functions.similarity import SQL_SIMILARITIES
from firmfold.settings import EXACT, BlockingRule, Comparison, Level

_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_IDENTIFIER = r"\b[A-Za-z_]\w*\b(?!\s*\()"
_EQUALS = r"(?<![<>!=])==?(?![>=])"
_EDIT_DISTANCE = rf"levenshtein\((?:{NAME}_l,{NAME}_r|{NAME}_r,{NAME}_l)\)"
_EDIT_LIMITS = (
    rf"{_EDIT_DISTANCE}<(?P<or_equal>=?)(?P<n>\d+)",
    rf"(?P<n>\d+)>(?P<or_equal>=?){_EDIT_DISTANCE}",
)
_OVERLAP = re.compile(r"arrays_overlap\s*\((.*)\)", re.IGNORECASE | re.DOTALL)


def add_column_suffix(expression: str, columns: Collection[str], suffix: str) -> str:
    """Append ``suffix`` to column references so the expression applies to one side of a pair."""
    known_columns = {name.lower() for name in columns}
    return _rename_identifiers(
        expression,
        lambda name: name + suffix if name.lower() in known_columns else name,
    )


def make_symmetric(condition: str) -> str:
    """Rewrite the condition so that it does not depend on which record is on the left."""
    if extract_join_keys(condition):
        return f"coalesce({condition}, false)"
    return f"coalesce(({condition}) OR ({_swap_sides(condition)}), false)"


def get_referenced_names(
    rules: Iterable[BlockingRule], comparisons: Iterable[Comparison]
) -> set[str]:
    """Return all identifiers in the rules and comparisons that could be record columns."""
    names, conditions = set(), []
    for rule in rules:
        names.update(*map(_extract_identifiers, rule.join_keys))
        names.update([NAME] if rule.max_edits is not None else [])
        conditions.append(rule.condition)
    for comparison in comparisons:
        names.add(comparison.column)
        conditions.extend(level.condition for level in comparison.levels)
    return names | {
        _strip_side_suffix(n)
        for sql in conditions
        if sql
        for n in _extract_identifiers(sql)
    }


def get_referenced_columns(
    rules: Iterable[BlockingRule],
    comparisons: Iterable[Comparison],
    available_columns: Iterable[str],
) -> list[str]:
    """Return the available columns that are referenced by the rules and comparisons."""
    referenced = {name.lower() for name in get_referenced_names(rules, comparisons)}
    return [name for name in available_columns if name.lower() in referenced]


def rules_from_sql(condition: str) -> list[BlockingRule]:
    """Parse blocking rules from SQL such as ``l.name[:2] = r.name[:2] AND city_l <> city_r``.

    Each OR branch becomes a separate rule, since each needs its own join.
    """
    return [_parse_rule(branch) for branch in _terms(_to_spark_syntax(condition), "OR")]


def level_from_sql(
    condition: str, column: str, label: str, m: float | None = None
) -> Level:
    """Parse a comparison level for ``column`` from a SQL condition or the keyword ``ELSE``."""
    condition = _strip_outer_parentheses(_to_spark_syntax(condition))
    normalized = _normalize_sql(condition)
    name = re.escape(column.lower())
    if normalized == "else":
        return Level(label, m=m)
    if (extract_join_key(condition) or "").lower() == column.lower():
        return Level(label, EXACT, m=m)
    match = re.fullmatch(
        rf"(\w+)\({name}_([lr]),{name}_(?!\2)[lr]\)>=(\d*\.?\d+)", normalized
    )
    if match and match[1] in SQL_SIMILARITIES:
        return Level(label, SQL_SIMILARITIES[match[1]], float(match[3]), m=m)
    return Level(label, condition=condition, m=m)


def extract_join_key(term: str) -> str | None:
    """Return the join key ``f(record)`` if the term is exactly ``f(left) = f(right)``, else None.

    For null-safe equality (``<=>``), the key is wrapped in an array, since arrays containing null
    compare equal.
    """
    if key := _extract_common_expression(_split_operands(term, "<=>")):
        return f"array({key})"
    return _extract_common_expression(_split_operands(term, _EQUALS))


def extract_join_keys(condition: str) -> list[str]:
    """Return the join key of each AND term, or an empty list if any term has none."""
    keys = [extract_join_key(term) for term in _terms(condition, "AND")]
    return keys if all(keys) else []


def extract_prefix_key(condition: str) -> str | None:
    """Return a key for a ``startswith`` condition between both sides of a column, else None.

    The condition may include a minimum ``length``. It holds in at least one direction if and only
    if one record's key is a prefix of the other's.
    """
    terms = sorted(map(_normalize_sql, _terms(condition, "AND")), reverse=True)
    pattern = r"startswith\((\w+)_([lr]),(\1_(?!\2)[lr])\)(?: length\(\3\)(>=?\d+))?"
    if match := re.fullmatch(pattern, " ".join(terms)):
        return f"if(length({match[1]}) {match[4] or '>= 0'}, {match[1]}, NULL)"
    return None


def _parse_rule(conjunction: str) -> BlockingRule:
    keys = []
    residual_terms = []
    max_edits = None
    overlap = None
    for term in _terms(conjunction, "AND"):
        match = _OVERLAP.fullmatch(term)
        if key := extract_join_key(term):
            keys.append(key)
        elif max_edits is None and (limit := _parse_edit_limit(term)) >= 0:
            max_edits = limit
        elif (
            match
            and not overlap
            and (array_expr := _extract_common_expression(_split(match[1], ",")))
        ):
            overlap = array_expr
        else:
            residual_terms.append(term)
    overlap = overlap or next(
        filter(None, map(_extract_overlap_keys, residual_terms)), None
    )
    condition = " AND ".join(f"({term})" for term in residual_terms)
    return BlockingRule(tuple(keys), max_edits, condition or None, overlap)


def _parse_edit_limit(term: str) -> int:
    """Return the term's maximum edit distance between names, or -1 if it is not such a limit."""
    for pattern in _EDIT_LIMITS:
        if match := re.fullmatch(pattern, _normalize_sql(term)):
            return int(match["n"]) - (not match["or_equal"])
    return -1


def _extract_overlap_keys(term: str) -> str | None:
    """Return an array of both keys in ``f(left) = g(right)``; matching records share a key."""
    for operator, template in ((_EQUALS, "{}"), ("<=>", "array({})")):
        operands = _split_operands(term, operator)
        if sorted(map(_get_side_suffixes, operands)) == [["_l"], ["_r"]]:
            return f"array({', '.join(template.format(_rename_identifiers(s, _strip_side_suffix)) for s in operands)})"
    return None


def _replace_outside_literals(
    pattern: str, replace: Callable[[re.Match], str], sql: str
) -> str:
    return re.sub(
        f"{_LITERAL}|{pattern}", lambda m: m[0] if m[0][0] in "'\"" else replace(m), sql
    )


def _to_spark_syntax(condition: str) -> str:
    """Rewrite ``l.name`` to ``name_l`` and ``name_l[:2]`` to ``substr(name_l, 1, 2)``."""
    rewrites = {
        r"\b([lrLR])\.`?(\w+)`?": lambda m: f"{m[2]}_{m[1].lower()}",
        r"(?<=\w)_[LR]\b": lambda m: m[0].lower(),
        r"(\w+)\[:(\d+)\]": lambda m: f"substr({m[1]}, 1, {m[2]})",
    }
    for pattern, replace in rewrites.items():
        condition = _replace_outside_literals(pattern, replace, condition.strip())
    return condition


def _rename_identifiers(sql: str, rename: Callable[[str], str]) -> str:
    return _replace_outside_literals(_IDENTIFIER, lambda m: rename(m[0]), sql)


def _extract_identifiers(sql: str) -> set[str]:
    return set(re.findall(_IDENTIFIER, re.sub(_LITERAL, "''", sql)))


def _strip_side_suffix(name: str) -> str:
    return re.sub(r"_[lr]$", "", name)


def _swap_sides(sql: str) -> str:
    opposite_suffix = {"_l": "_r", "_r": "_l"}
    return _rename_identifiers(
        sql, lambda name: name[:-2] + opposite_suffix.get(name[-2:], name[-2:])
    )


def _normalize_sql(sql: str) -> str:
    return _replace_outside_literals(r"\s+|\w+", lambda m: m[0].strip().lower(), sql)


def _split(sql: str, separator: str) -> list[str]:
    """Split on top-level separators, ignoring those in literals, parentheses, CASE and BETWEEN."""
    token_pattern = rf"{_LITERAL}|(?P<opens>\(|\bCASE\b)|(?P<closes>\)|\bEND\b)|(?P<cut>{separator})"
    parts = []
    start = 0
    depth = 0
    in_between_clause = False
    for token in re.finditer(
        rf"{token_pattern}|(?P<between>\bBETWEEN\b)", sql, re.IGNORECASE
    ):
        depth += (token.lastgroup == "opens") - (token.lastgroup == "closes")
        if depth == 0 and (
            token.lastgroup == "between"
            or in_between_clause
            and token[0].upper() == "AND"
        ):
            in_between_clause = not in_between_clause
        elif depth == 0 and token.lastgroup == "cut":
            parts.append(sql[start : token.start()].strip())
            start = token.end()
    return [*parts, sql[start:].strip()]


def _strip_outer_parentheses(sql: str) -> str:
    """Remove parentheses that enclose the entire expression."""
    parens = [token for token in re.findall(rf"{_LITERAL}|[()]", sql) if token in "()"]
    depths = accumulate(1 if paren == "(" else -1 for paren in parens[:-1])
    is_wrapped = sql.startswith("(") and sql.endswith(")") and all(depths)
    return _strip_outer_parentheses(sql[1:-1].strip()) if is_wrapped else sql


def _terms(sql: str, operator: str) -> list[str]:
    """Flatten a possibly nested AND or OR expression into its terms. AND has higher precedence."""
    sql = _strip_outer_parentheses(sql)
    parts = _split(sql, rf"\b{operator}\b")
    if len(parts) == 1 or operator == "AND" and len(_split(sql, r"\bOR\b")) > 1:
        return [sql]
    return [term for part in parts for term in _terms(part, operator)]


def _split_operands(term: str, operator: str) -> list[str]:
    """Return the operands if the term is a single ``operator`` comparison, else ``[term]``."""
    return (
        [term]
        if len(_split(term, r"\b(?:AND|OR|NOT)\b")) > 1
        else _split(term, operator)
    )


def _get_side_suffixes(sql: str) -> list[str]:
    return sorted({name[-2:] for name in _extract_identifiers(sql)} & {"_l", "_r"})


def _extract_common_expression(operands: Sequence[str]) -> str | None:
    if len(operands) != 2 or _normalize_sql(_swap_sides(operands[0])) != _normalize_sql(
        operands[1]
    ):
        return None
    return (
        _rename_identifiers(operands[0], _strip_side_suffix)
        if len(_get_side_suffixes(operands[0])) == 1
        else None
    )
