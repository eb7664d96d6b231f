"""Reads a firewall line field by field, without regular expressions for the line.

What the parser is compared with: the log format as its description words it.
"""

from __future__ import annotations

import datetime as dt

MAX_INT = 2 ** 31 - 1
DIGITS = "0123456789"


class NoMatch(Exception):
    pass


class Line:
    """A position in a text that moves over what it reads."""

    def __init__(self, text: str, at: int = 0):
        self.text, self.at = text, at

    def literal(self, text: str) -> None:
        if not self.text.startswith(text, self.at):
            raise NoMatch(text)
        self.at += len(text)

    def run(self, wanted) -> str:
        start = self.at
        while self.at < len(self.text) and wanted(self.text[self.at]):
            self.at += 1
        if start == self.at:
            raise NoMatch("nothing there")
        return self.text[start:self.at]

    def spaces(self) -> str:
        return self.run(str.isspace)

    def comma(self) -> None:
        self.at += self.text.startswith(",", self.at)


def plain(c: str) -> bool:
    return not c.isspace() and c != ","


def length(line: Line) -> str:
    line.spaces()
    line.literal("len")
    line.spaces()
    return line.run(DIGITS.__contains__)


def value_start(line: Line) -> None:
    """White space before a value; of white space alone, the last character is the value."""
    if len(line.spaces()) > 1 and line.text[line.at:line.at + 1] == ",":
        line.at -= 1


def strict_tail(line: Line) -> list[str]:
    value_start(line)
    protocol = line.run(lambda c: c != ",")
    line.literal(",")
    value_start(line)
    endpoints = line.run(lambda c: c != ",")
    line.literal(",")
    return [protocol, endpoints, length(line)]


def values(line: Line) -> list[tuple[int, int]]:
    """Starts and ends that a value behind white space may have: the latest start, then the longest."""
    first = line.at
    line.spaces()
    comma = line.text.find(",", first)
    stop = len(line.text) if comma < 0 else comma
    return [(start, end) for start in range(line.at, first, -1) for end in range(stop, start, -1)]


def lenient_tail(line: Line) -> list[str]:
    """Commas may be missing: the first protocol for which endpoints and a length follow."""
    text = line.text
    for start, end in values(line):
        second = Line(text, end)
        second.comma()
        if not text[second.at:second.at + 1].isspace():
            continue
        for first, last in values(second):
            rest = Line(text, last)
            rest.comma()
            try:
                return [text[start:end], text[first:last], length(rest)]
            except NoMatch:
                continue
    raise NoMatch("length")


def fields(text: str, lenient: bool) -> list[str]:
    """Time, host, in, out, state, MAC, protocol, endpoints and length of a line."""
    line = Line(text)
    month = line.run(lambda c: c.isalnum() or c == "_")
    if len(month) != 3:
        raise NoMatch("month")
    line.spaces()
    day = line.run(DIGITS.__contains__)
    line.spaces()
    clock = line.run(lambda c: not c.isspace())
    if len(day) > 2 or [len(p) for p in clock.split(":")] != [2, 2, 2] or set(clock) - set(DIGITS + ":"):
        raise NoMatch("time")
    line.spaces()
    out = [f"{month} {day} {clock}", line.run(lambda c: not c.isspace())]
    line.spaces()
    line.literal("srcnat:")
    line.spaces()
    line.literal("in:")
    out.append(line.run(lambda c: not c.isspace()))
    line.spaces()
    line.literal("out:")
    if lenient:
        state = text.find("connection-state:", line.at)
        before = text[line.at:state].rstrip() if state >= 0 else ""
        if not before or len(before) == state - line.at or "," in before[:-1]:
            raise NoMatch("out")
        # Without a comma, only the last blank separates the value.
        out.append(before[:-1] if before[-1] == "," else text[line.at:state - 1])
        line.at = state
    else:
        out.append(line.run(plain))
        line.comma()
        line.spaces()
    for name, gap in (("connection-state:", False), ("src-mac", True)):
        line.literal(name)
        if gap:
            line.spaces()
        out.append(line.run(plain))
        line.comma()
        line.spaces()
    line.literal("proto")
    return out + (lenient_tail if lenient else strict_tail)(line)


def endpoint_pair(text: str) -> tuple[str, str, str, str] | None:
    """The first address:port->address:port in the text."""
    for arrow in (i for i in range(len(text)) if text.startswith("->", i)):
        start = arrow
        while start and text[start - 1] in DIGITS + ".:":
            start -= 1
        end = arrow + 2
        while end < len(text) and text[end] in DIGITS + ".:":
            end += 1
        left, right = text[start:arrow].split(":")[-2:], text[arrow + 2:end].split(":")[:2]
        if len(left) == len(right) == 2 and left[1] and right[1].split(".")[0]:
            source, target = left[0].split(".")[-4:], right[0].split(".")
            if len(source) == len(target) == 4 and all(source) and all(target) and "." not in left[1]:
                return ".".join(source), left[1], right[0], right[1].split(".")[0]
    return None


def scan(text: str, lenient: bool = False) -> tuple:
    """The parse status, then for a readable line its typed fields (the year is 2025)."""
    text = text.strip()
    if not text:
        return ("blank",)
    try:
        time, host, inside, outside, state, mac, protocol, pair, size = fields(text, lenient)
    except NoMatch:
        return ("format",)
    try:
        stamp = dt.datetime.strptime(f"2025 {time}", "%Y %b %d %H:%M:%S")
    except ValueError:
        return ("timestamp",)
    found = endpoint_pair(pair)
    if not found:
        return ("endpoints",)
    small = lambda digits: int(digits) if int(digits) <= MAX_INT else None
    return ("ok", stamp, host, inside, outside, state, mac, protocol, found[0], small(found[1]),
            found[2], small(found[3]), small(size))
