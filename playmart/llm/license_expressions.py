"""SPDX license expressions, such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import IntEnum


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5


# License families, given as identifier prefixes.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.RESERVED: "all-rights-reserved proprietary none",
    LicenseCategory.RESTRICTED: "cc-by-nc cc-by-nd busl sspl elastic polyform",
    LicenseCategory.COPYLEFT: "gpl agpl gfdl eupl osl odbl cc-by-sa",
    LicenseCategory.WEAK_COPYLEFT: "lgpl mpl epl cddl artistic ofl",
    LicenseCategory.PERMISSIVE: "mit apache bsd 0bsd isc zlib bsl psf python unlicense cc0 cc-by",
}
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families.split()
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def parse(text: str) -> list[str]:
    """Parse the expression at the start of ``text`` to postfix, using the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, such as a comment
    terminator. ``with`` has the highest precedence and ``or`` the lowest. Raises ``ValueError`` if
    an operand or a closing parenthesis is missing.
    """
    output = []
    operator_stack = []
    expects_operand = True
    position = 0
    text = text.lower()
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            break
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(normalize_license_id(token))
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                break
    if expects_operand or "(" in operator_stack:
        raise ValueError("incomplete license expression")
    return output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> LicenseCategory:
    """Evaluate a postfix expression to a license category.

    ``or`` takes the more permissive operand, since the user may choose, and ``and`` the more
    restrictive, since both apply. A ``with`` exception turns copyleft into weak copyleft.
    """
    stack: list[LicenseCategory] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(get_license_category(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseCategory.WEAK_COPYLEFT
                if left == LicenseCategory.COPYLEFT
                else left
            )
        else:
            stack.append(max(left, right) if token == "or" else min(left, right))
    return stack[0]


def extract_license_labels(postfix: Sequence[str]) -> set[str]:
    """Return the license labels in an expression, excluding license exceptions."""
    token_pairs = zip(postfix, [*postfix[1:], None])
    return {
        token
        for token, next_token in token_pairs
        if token not in _PRECEDENCE and next_token != "with"
    }


def normalize_license_id(identifier: str) -> str:
    """Return a short label: ``gpl-3`` for ``gpl-3.0-or-later``, ``cc-by-nc`` for ``cc-by-nc-4.0``."""
    label = re.sub(r"(?<=\d)(\.0)?(\+|-only|-or-later)?$", "", identifier)
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else label


def get_license_category(label: str) -> LicenseCategory:
    """Return the category of the label's license family, using the longest prefix match."""
    families = [
        family for family in _CATEGORY_BY_FAMILY if f"{label}-".startswith(f"{family}-")
    ]
    return (
        _CATEGORY_BY_FAMILY[max(families, key=len)]
        if families
        else LicenseCategory.UNKNOWN
    )
