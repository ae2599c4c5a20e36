"""Paths into JSON documents: members by name, elements by place, and all of either."""

from __future__ import annotations

import json
import re
from functools import lru_cache

ALL = object()
_STEP = re.compile(r"""[ \t\r\n]*(?:
    \.(?P<name>[A-Za-z_\u0080-\U0010FFFF][0-9A-Za-z_\u0080-\U0010FFFF]*) | \.(?P<members>\*)
  | \[[ \t\r\n]*(?: (?P<all>\*) | (?P<place>0|-?[1-9][0-9]*)
      | '(?P<single>(?:[^'\\\x00-\x1f]|\\['\\/bfnrtu])*)' | "(?P<double>(?:[^"\\\x00-\x1f]|\\["\\/bfnrtu])*)" )[ \t\r\n]*\])""", re.X)


@lru_cache(4096)
def steps(path: str) -> tuple:
    """The steps after ``$``: a name, a place, or ALL. ValueError for paths of any other form."""
    out, at = [], 1
    if not path.startswith("$"):
        raise ValueError("a path starts with $")
    while at < len(path):
        step = _STEP.match(path, at)
        if step is None:
            raise ValueError(f"no step at character {at}")
        quoted = step["single"] if step["single"] is not None else step["double"]
        if quoted is not None:
            if step["single"] is not None:
                quoted = quoted.replace("\\'", "'").replace('"', '\\"')
            out.append(json.loads(f'"{quoted}"'))
        elif step["place"]:
            out.append(int(step["place"]))
        else:
            out.append(step["name"] or ALL)
        at = step.end()
    return tuple(out)


def select(value, path: str) -> list:
    """All values that ``path`` selects, in the order of the document."""
    found = [value]
    for step in steps(path):
        if step is ALL:
            found = [x for v in found if isinstance(v, (dict, list)) for x in (v.values() if isinstance(v, dict) else v)]
        elif isinstance(step, int):
            found = [v[step] for v in found if isinstance(v, list) and -len(v) <= step < len(v)]
        else:
            found = [v[step] for v in found if isinstance(v, dict) and step in v]
    return found
