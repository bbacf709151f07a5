"""Named log tokens and a compiler from token patterns to one Java regex.

A pattern mixes plain regex with tokens:

* ``%{TOKEN}`` matches a token without capturing it (or, with
  ``named_only=False``, captures it under the token's own name);
* ``%{TOKEN:field}`` captures it as ``field``;
* ``%{TOKEN:field:type}`` also converts it (int, long, short, float, double,
  boolean, string, or duration for ISO-8601 durations such as ``PT1H2M3.5S``);
* ``(?<field>...)`` captures raw regex as ``field``.

Tokens are expanded once, on the driver, into a single literal regex with
numbered groups (Java group names cannot hold underscores), plus a table of
which group holds which field.  Matching runs inside Spark's regex functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

# RFC 3986: characters of a path segment, and those that a query or a fragment adds.
_PCHAR = r"(?:[A-Za-z0-9._~!$&'()*+,;=:@-]|%[0-9A-Fa-f]{2})"
_QUERY = rf"(?:{_PCHAR}|[/?])*+"
# RFC 1123: a host label begins and ends with a letter or digit and has up to 63 characters.
_LABEL = r"[0-9A-Za-z](?:[0-9A-Za-z-]{0,61}[0-9A-Za-z])?"
# RFC 3986: a decimal octet.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# RFC 5424 severities with their usual short forms, and the levels that logging libraries add.
_LEVELS = ["emergency", "emerg", "alert", "critical", "crit", "error", "err", "warning", "warn", "notice", "informational", "info", "debug", "trace", "fatal", "severe"]


# RFC 3339: two digits each for month, day, hour, minute and second, with any number of digits behind the second.
_FULL_DATE = r"[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):?[0-5][0-9]"
_TO_SECOND = r":?(?:[0-5][0-9]|60)(?:[.,][0-9]++)?+"
# RFC 822: zones by name, by military letter, or as an offset.
_ZONE_822 = r"(?:UT|GMT|[ECMP][SD]T|[A-IK-Z]|[+-][0-9]{4})(?![0-9A-Za-z])"


def _names(words: list[str]) -> str:
    """Each word in full or as its first three letters."""
    return "(?:" + "|".join(w if len(w) == 3 else f"{w[:3]}(?:{w[3:]})?" for w in words) + ")"


def _ipv6() -> str:
    """RFC 4291: eight groups, or fewer around one ``::``; the last two groups may be an IPv4 address."""
    group, dotted = "[0-9A-Fa-f]{1,4}", rf"{_OCTET}(?:\.{_OCTET}){{3}}"
    forms = [rf"(?:{group}:){{6}}{dotted}", rf"(?:{group}:){{7}}{group}"]
    for before in range(7, -1, -1):
        after = 7 - before
        head = rf"{group}(?::{group}){{{before - 1}}}" if before else ""
        tails = [rf"(?:{group}:){{0,{after - 2}}}{dotted}"] if after >= 2 else []
        tails += [rf"{group}(?::{group}){{0,{after - 1}}}"] if after else []
        forms.append(f"{head}::" + (f"(?:{'|'.join(tails)})?" if tails else ""))
    return "|".join(forms)


# Base tokens: the usual names, each a Java regex fragment that may use other tokens.
BASE_TOKENS: dict[str, str] = {
    # numbers and words
    "INT": r"[+-]?[0-9]+",
    "POSINT": r"[1-9][0-9]*",
    "NONNEGINT": r"[0-9]+",
    "BASE10NUM": r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)",
    "NUMBER": r"%{BASE10NUM}",
    "BASE16NUM": r"(?:0[xX])?[0-9A-Fa-f]+",
    "WORD": r"\b\w+\b",
    "NOTSPACE": r"\S+",
    "SPACE": r"\s*",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "QUOTEDSTRING": r"\"(?:[^\"\\]++|\\.)*+\"|'(?:[^'\\]++|\\.)*+'",
    "QS": r"%{QUOTEDSTRING}",
    # RFC 4122: groups of 8, 4, 4, 4 and 12 hex digits
    "UUID": "-".join(f"[0-9A-Fa-f]{{{n}}}" for n in (8, 4, 4, 4, 12)),
    # RFC 8141: urn, a namespace of 2 to 32 characters, and a name
    "URN": rf"[Uu][Rr][Nn]:[0-9A-Za-z][0-9A-Za-z-]{{0,30}}[0-9A-Za-z]:{_PCHAR}(?:{_PCHAR}|/)*+",
    # network
    "MAC_COLON": r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "MAC_HYPHEN": r"[0-9A-Fa-f]{2}(?:-[0-9A-Fa-f]{2}){5}",
    "MAC_DOTTED": r"[0-9A-Fa-f]{4}(?:\.[0-9A-Fa-f]{4}){2}",
    "MAC": r"%{MAC_COLON}|%{MAC_HYPHEN}|%{MAC_DOTTED}",
    "COMMONMAC": r"%{MAC_COLON}",
    "WINDOWSMAC": r"%{MAC_HYPHEN}",
    "CISCOMAC": r"%{MAC_DOTTED}",
    "IPV4": rf"(?<![0-9]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9])",
    "IPV6": _ipv6(),
    "IP": r"%{IPV6}|%{IPV4}",
    "HOSTNAME": rf"\b{_LABEL}(?:\.{_LABEL})*+\.?(?![0-9A-Za-z])",
    "IPORHOST": r"%{IP}|%{HOSTNAME}",
    "HOSTPORT": r"%{IPORHOST}:%{POSINT}",
    # RFC 5322: a dot-atom before the at sign
    "EMAILLOCALPART": r"[0-9A-Za-z!#$%&'*+/=?^_`{|}~-]+(?:\.[0-9A-Za-z!#$%&'*+/=?^_`{|}~-]+)*",
    "EMAILADDRESS": r"%{EMAILLOCALPART}@%{HOSTNAME}",
    "USERNAME": r"[A-Za-z0-9._-]+",
    "USER": r"%{USERNAME}",
    # paths and URIs
    "UNIXPATH": r"(?:/[^/\s?#]*)+",
    "WINPATH": r"(?:[A-Za-z]:\\|\\\\[^\\/:*?\"<>|\r\n]+\\)(?:[^\\/:*?\"<>|\r\n]+\\?)*+",
    "PATH": r"%{UNIXPATH}|%{WINPATH}",
    "URIPROTO": r"[A-Za-z][A-Za-z0-9+.-]*",
    "URIHOST": r"(?:\[%{IPV6}\]|%{IPORHOST})(?::[0-9]+)?",
    "URIPATH": rf"(?:/{_PCHAR}*+)++",
    "URIPARAM": rf"\?{_QUERY}",
    "URIPATHPARAM": r"%{URIPATH}(?:%{URIPARAM})?",
    "URI": rf"%{{URIPROTO}}://(?:[^\s/?#@]*@)?(?:%{{URIHOST}})?(?:%{{URIPATH}})?(?:%{{URIPARAM}})?(?:#{_QUERY})?",
    # dates and times (RFC 3339, RFC 5322, and the layouts of servers)
    "MONTH": rf"\b{_names(_MONTHS)}\b",
    "MONTHNUM": r"1[0-2]|0?[1-9]",
    "MONTHDAY": r"3[01]|[12][0-9]|0?[1-9]",
    "DAY": _names(_DAYS),
    "YEAR": r"[0-9]{4}|[0-9]{2}",
    "HOUR": r"2[0-3]|[01]?[0-9]",
    "MINUTE": r"[0-5][0-9]",
    # 60 is a leap second
    "SECOND": r"(?:[0-5][0-9]|60|[0-9](?![0-9]))(?:[.,][0-9]++)?+",
    "TIME": r"%{HOUR}:%{MINUTE}(?::%{SECOND})?",
    "TZ": r"[A-Z]{3,4}",
    "ISO8601_TIMEZONE": r"Z|[+-]%{HOUR}:?%{MINUTE}",
    # RFC 3339, where ISO 8601 also allows to leave out the colons, the seconds or the offset
    "TIMESTAMP_ISO8601": rf"{_FULL_DATE}[Tt ]{_HOUR_MINUTE}(?:{_TO_SECOND})?+(?:[Zz]|[+-]{_HOUR_MINUTE})?+",
    "DATE_US": r"%{MONTHNUM}[/-]%{MONTHDAY}[/-]%{YEAR}",
    # day first, with the same separator twice
    "DATE_EU": "|".join(rf"%{{MONTHDAY}}{mark}%{{MONTHNUM}}{mark}(?:%{{YEAR}})" for mark in (r"\.", "/", "-")),
    "DATE": r"%{DATE_US}|%{DATE_EU}",
    # a date and a time of day as spreadsheets and browsers print them
    "DATESTAMP": r"(?:%{DATE}),? +%{TIME}(?: ?[AaPp][Mm]\b)?+",
    # RFC 822, section 5.1: [day ","] day month year-of-two-digits hour zone
    "DATESTAMP_RFC822": rf"(?:%{{DAY}}, )?+[0-9]{{1,2}} %{{MONTH}} [0-9]{{2}} {_HOUR_MINUTE}(?:{_TO_SECOND})?+ {_ZONE_822}",
    # RFC 2822, section 3.3: the year has four digits, and the zone is an offset; old mail may still name it
    "DATESTAMP_RFC2822": rf"(?:%{{DAY}}, +)?+[0-9]{{1,2}} +%{{MONTH}} +[0-9]{{4,}} +{_HOUR_MINUTE}(?:{_TO_SECOND})?+ +{_ZONE_822}",
    # what the POSIX command date prints by default: the day is padded with a space, and the zone stands before the year
    "DATESTAMP_OTHER": rf"(?:{_names(_DAYS)}) {_names(_MONTHS)} [ 1-3]?[0-9] {_HOUR_MINUTE}{_TO_SECOND} [A-Z]{{1,5}} [0-9]{{4}}",
    "DATESTAMP_EVENTLOG": r"[0-9]{4}(?:[0-9]{2}){5}",
    "SYSLOGTIMESTAMP": r"%{MONTH} +%{MONTHDAY} %{TIME}",
    "HTTPDATE": r"%{MONTHDAY}/%{MONTH}/%{YEAR}:%{TIME} [+-]?[0-9]{4}",
    # levels
    "LOGLEVEL": "(?i:" + "|".join(_LEVELS) + ")",
    # syslog parts; RFC 3164: the name ends where a bracket, a colon or a space follows
    "PROG": r"[^\s:\[\]]++(?::++[^\s:\[\]]++)*+",
    "SYSLOGPROG": r"%{PROG:program}(?:\[%{POSINT:pid}\])?",
    "SYSLOGHOST": r"%{IPORHOST}",
    # web access: a quote inside a quoted field is escaped
    "COMMONAPACHELOG": r"%{IPORHOST:clientip} %{USER:ident} %{USER:auth} \[%{HTTPDATE:timestamp}\] \"(?:%{WORD:verb} %{NOTSPACE:request}(?: HTTP/%{NUMBER:httpversion})?|%{DATA:rawrequest})\" %{NUMBER:response} (?:%{NUMBER:bytes}|-)",
    "COMBINEDAPACHELOG": r"%{COMMONAPACHELOG} %{QS:referrer} %{QS:agent}",
}

_TOKEN = re.compile(r"%\{(\w+)(?::([\w.@\[\]-]+))?(?::(\w+))?\}")
_CONVERT = {
    "int": "int",
    "integer": "int",
    "long": "bigint",
    "short": "smallint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "bool": "boolean",
    "string": "string",
    "duration": "interval day to second",
}


class PatternError(ValueError):
    """A pattern names an unknown token or its tokens refer to each other in a cycle."""


@dataclass(frozen=True)
class Field:
    name: str
    group: int
    type: str  # Spark SQL type name


@dataclass(frozen=True)
class CompiledPattern:
    regex: str
    group_count: int
    fields: tuple[Field, ...]

    def names(self) -> list[str]:
        seen: list[str] = []
        for f in self.fields:
            if f.name not in seen:
                seen.append(f.name)
        return seen


def _expand(pattern: str, tokens: dict[str, str], named_only: bool, stack: tuple[str, ...], types: dict) -> str:
    def repl(m: re.Match) -> str:
        token, field, conv = m.group(1), m.group(2), m.group(3)
        if token not in tokens:
            raise PatternError(f"unknown token %{{{token}}}")
        if token in stack:
            raise PatternError("token cycle: " + " -> ".join(stack + (token,)))
        body = _expand(tokens[token], tokens, named_only, stack + (token,), types)
        if field:
            if conv:
                types[field] = _CONVERT.get(conv.lower(), "string")
            return f"(?P<{field}>{body})"
        if not named_only:
            return f"(?P<{token}>{body})"
        return f"(?:{body})"

    return _TOKEN.sub(repl, pattern)


def _number_groups(expanded: str) -> tuple[str, int, list[tuple[str, int]]]:
    """Turn ``(?P<n>`` and ``(?<n>`` into plain numbered groups."""
    out: list[str] = []
    names: list[tuple[str, int]] = []
    group = 0
    i, n = 0, len(expanded)
    in_class = False
    while i < n:
        ch = expanded[i]
        if ch == "\\":
            out.append(expanded[i : i + 2])
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            out.append(ch)
            i += 1
            if i < n and expanded[i] == "^":
                out.append("^")
                i += 1
            if i < n and expanded[i] == "]":
                out.append("]")
                i += 1
            continue
        if ch == "(":
            m = re.match(r"\(\?P?<([A-Za-z][\w.@\[\]-]*)>", expanded[i:])
            if m:
                group += 1
                names.append((m.group(1), group))
                out.append("(")
                i += m.end()
                continue
            if expanded.startswith("(?", i):
                out.append("(")
                i += 1
                continue
            group += 1
            out.append("(")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out), group, names


def compile_pattern(pattern: str, definitions: dict[str, str] | None = None, named_only: bool = True) -> CompiledPattern:
    """Expand tokens and number the groups.

    ``definitions`` add or override tokens; an unknown token raises
    ``PatternError`` before any data is read.
    """
    tokens = dict(BASE_TOKENS)
    if definitions:
        tokens.update(definitions)
    types: dict[str, str] = {}
    expanded = _expand(pattern, tokens, named_only, (), types)
    regex, count, names = _number_groups(expanded)
    fields = tuple(Field(name, g, types.get(name, "string")) for name, g in names)
    return CompiledPattern(regex, count, fields)


def merge_patterns(patterns: Sequence[CompiledPattern]) -> CompiledPattern:
    """One pattern that looks for each of ``patterns`` anywhere in a line, and matches every line.

    Groups of a pattern that is not there stay empty. Fields of later patterns come first, so that these win on a shared name.
    """
    regex, fields, groups = "^", [], 0
    for pattern in patterns:
        shifted = re.sub(r"\\(?:([1-9][0-9]*)|.)", lambda m: f"\\{int(m[1]) + groups}" if m[1] else m[0], pattern.regex, flags=re.DOTALL)
        regex += f"(?:(?=(?s:.*?)(?:{shifted}))|)"
        fields = [Field(f.name, f.group + groups, f.type) for f in pattern.fields] + fields
        groups += pattern.group_count
    return CompiledPattern(regex, groups, tuple(fields))


def read_definitions(text: str) -> dict[str, str]:
    """Token definitions in the usual file layout: a name, white space and a regex per line.

    Names are upper-case letters, digits and ``_``; lines that do not start with one are ignored.
    """
    return dict(re.findall(r"^([A-Z0-9_]+)[ \t]+(\S.*?)[ \t\r]*$", text, re.MULTILINE))


def read_definition_folder(folder: str | Path) -> dict[str, str]:
    """Token definitions of all files in a local folder, read in order of file name; a later file wins."""
    found: dict[str, str] = {}
    for file in sorted(Path(folder).iterdir()):
        if file.is_file():
            found |= read_definitions(file.read_text(encoding="utf-8"))
    return found
