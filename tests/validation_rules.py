"""Plain-Python statements of the record validation rules, one record at a time.

They are deliberately naive (``json.loads`` and loops); the Spark rule sets must
give the same results.
"""

from __future__ import annotations

import json
import math

import regex

ABSENT = object()
FIELDS = ("nome", "email", "idade", "enderecos")
WORD = r"[\p{L}\p{N}_]"
LABEL = regex.compile(r"[\p{L}\p{Nd}](?:[\p{L}\p{Nd}\-]*[\p{L}\p{Nd}])?")


class _Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate
    return dict(pairs)


def _constant(name):
    raise ValueError(name)


def parse(payload):
    """The payload as a dict, or None when it is not exactly one JSON object."""
    try:
        value = json.loads(payload.strip(), object_pairs_hook=_pairs, parse_constant=_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(v):
    if v is ABSENT:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer" if -2 ** 63 <= v < 2 ** 63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def integral(v):
    k = kind(v)
    return k == "integer" or (k == "number" and math.isfinite(float(v)) and float(v) == math.floor(float(v)))


def lax_int(v):
    return integral(v) or (kind(v) == "string" and regex.fullmatch(r"[0-9]+", v) is not None)


def lax_value(v):
    return float(v) if kind(v) == "string" else float(v)


def get(obj, key):
    return obj.get(key, ABSENT)


def path(i, suffix=""):
    return f"enderecos[{i}]{suffix}"


def addresses(rec):
    v = get(rec, "enderecos")
    return list(enumerate(v)) if kind(v) == "array" else []


def matches_pattern(s):
    return regex.fullmatch(rf"{WORD.replace(']', '.-]')}+@{WORD.replace(']', '.-]')}+\.{WORD}+\n?", s) is not None


def is_email(s):
    parts = s.split("@")
    if len(parts) != 2 or not parts[0] or any(c.isspace() for c in parts[0]):
        return False
    labels = parts[1].split(".")
    return len(labels) >= 2 and all(LABEL.fullmatch(lb) for lb in labels)


def missing(rec):
    out = [k for k in FIELDS if get(rec, k) is ABSENT]
    for i, a in addresses(rec):
        if kind(a) == "object":
            out += [path(i, "." + k) for k in ("rua", "numero") if get(a, k) is ABSENT]
    return sorted(out)


def bad_types(rec):
    out = []
    for k, want in (("nome", "string"), ("email", "string"), ("idade", "integer"), ("enderecos", "array")):
        if kind(get(rec, k)) not in ("absent", want):
            out.append(k)
    for i, a in addresses(rec):
        if kind(a) != "object":
            out.append(path(i))
            continue
        if kind(get(a, "rua")) not in ("absent", "string"):
            out.append(path(i, ".rua"))
        if kind(get(a, "numero")) not in ("absent", "integer"):
            out.append(path(i, ".numero"))
    return sorted(out)


def nested(rec, with_unknown=False):
    out = []
    for i, a in addresses(rec):
        if kind(a) != "object":
            out.append((path(i), "type"))
            continue
        if kind(get(a, "rua")) not in ("absent", "string"):
            out.append((path(i, ".rua"), "type"))
        n = get(a, "numero")
        if kind(n) not in ("absent", "integer"):
            out.append((path(i, ".numero"), "type"))
        elif kind(n) == "integer" and n < 0:
            out.append((path(i, ".numero"), "minimum"))
        if with_unknown:
            out += [(path(i, "." + k), "unknown") for k in a if k not in ("rua", "numero")]
    return sorted(out)


def unknown(rec):
    out = [k for k in rec if k not in FIELDS]
    for i, a in addresses(rec):
        if kind(a) == "object":
            out += [path(i, "." + k) for k in a if k not in ("rua", "numero")]
    return sorted(out)


def custom(rec):
    out = []
    e = get(rec, "email")
    if kind(e) == "string" and "@" not in e:
        out.append(("email", "custom", "Por favor, forneça um email válido contendo '@'."))
    age = get(rec, "idade")
    if kind(age) not in ("integer", "number"):
        out.append(("idade", "type"))
    elif age <= 0:
        out.append(("idade", "custom", "A idade deve ser maior que zero."))
    return sorted(out)


def title_runs(s):
    out, prev_letter = [], False
    for c in s:
        letter = regex.fullmatch(r"\p{L}", c) is not None
        out.append(c.lower() if prev_letter else c.upper())
        prev_letter = letter
    return "".join(out)


def person_name(rec):
    n = get(rec, "nome")
    if kind(n) != "string":
        return None, None, None
    has_space = " " in n
    squeezed = n.replace(" ", "")
    alnum = bool(squeezed) and regex.fullmatch(r"[\p{L}\p{Nd}]+", squeezed) is not None
    return has_space, alnum, title_runs(n) if has_space and alnum else None


def typed(rec):
    out = []
    for k in ("nome",):
        if kind(get(rec, k)) not in ("absent", "string"):
            out.append((k, "type"))
    e = get(rec, "email")
    if kind(e) not in ("absent", "string"):
        out.append(("email", "type"))
    elif kind(e) == "string" and not matches_pattern(e):
        out.append(("email", "pattern"))
    age = get(rec, "idade")
    if kind(age) not in ("absent", "integer"):
        out.append(("idade", "type"))
    elif kind(age) == "integer" and age < 0:
        out.append(("idade", "minimum"))
    if kind(get(rec, "enderecos")) not in ("absent", "array"):
        out.append(("enderecos", "type"))
    out += nested(rec, with_unknown=True)
    out += [(k, "unknown") for k in rec if k not in FIELDS]
    return sorted(out)


def signup(rec):
    out = []
    n = get(rec, "nome")
    if kind(n) == "absent":
        out.append(("nome", "required", "Campo obrigatório"))
    elif kind(n) != "string":
        out.append(("nome", "type"))
    elif len(n) < 2:
        out.append(("nome", "min_length", "Pelo menos um"))
    age = get(rec, "idade")
    if kind(age) != "absent":
        if not lax_int(age):
            out.append(("idade", "type"))
        elif lax_value(age) < 18:
            out.append(("idade", "minimum", "Tem que ser maior que 18"))
    e = get(rec, "email")
    if kind(e) == "absent":
        out.append(("email", "required"))
    elif kind(e) != "string":
        out.append(("email", "type"))
    elif not is_email(e):
        out.append(("email", "email", "Email não é valido"))
    out += [(k, "unknown") for k in rec if k not in FIELDS]
    return sorted(out)


def required(rec):
    out = []
    n = get(rec, "nome")
    if kind(n) == "absent":
        out.append(("nome", "required"))
    elif kind(n) != "string":
        out.append(("nome", "type"))
    e = get(rec, "email")
    email_msg = "O campo 'email' deve conter um '@'."
    if kind(e) == "absent":
        out.append(("email", "required", email_msg))
    elif kind(e) != "string":
        out.append(("email", "type", email_msg))
    elif not is_email(e):
        out.append(("email", "email", email_msg))
    age = get(rec, "idade")
    age_msg = "A idade deve ser maior que zero."
    if kind(age) == "absent":
        out.append(("idade", "required", age_msg))
    elif not lax_int(age) or not -2**63 <= int(age) < 2**63:
        out.append(("idade", "type", age_msg))
    elif not lax_value(age) > 0:
        out.append(("idade", "minimum", age_msg))
    return sorted(out)


def required_value(rec):
    age = get(rec, "idade")
    value = int(age) if kind(age) != "string" else int(age)
    return get(rec, "nome"), get(rec, "email"), value if -2 ** 63 <= value < 2 ** 63 else None


def first(rec):
    for k in FIELDS:
        if get(rec, k) is ABSENT:
            return (k, "required")
    n = rec["nome"]
    if kind(n) != "string":
        return ("nome", "type")
    if len(n) < 1:
        return ("nome", "min_length")
    if kind(rec["email"]) != "string":
        return ("email", "type")
    if not integral(rec["idade"]):
        return ("idade", "type")
    if kind(rec["enderecos"]) != "array":
        return ("enderecos", "type")
    for i, a in enumerate(rec["enderecos"]):
        if kind(a) != "object":
            return (path(i), "type")
        for k in ("rua", "numero"):
            if k not in a:
                return (path(i, "." + k), "required")
        if kind(a["rua"]) != "string":
            return (path(i, ".rua"), "type")
        if not integral(a["numero"]):
            return (path(i, ".numero"), "type")
    return None
