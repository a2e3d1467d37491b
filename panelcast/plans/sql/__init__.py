"""Reference SQL (DuckDB dialect) stating what checkable queries return.

Each `<query>.sql` file is one statement over the input tables registered as
views under their own names. Shared common-table expressions live in
`_<name>.sql` fragments and are spliced in where a statement says
`{{name}}`, so the returned text is self-contained. Tests run it in DuckDB
and compare the result with the Spark query.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, str]:
    return {f.name[:-4]: f.read_text() for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}


def _expand(text: str, fragments: dict[str, str]) -> str:
    return _PLACEHOLDER.sub(lambda m: fragments["_" + m.group(1)].strip(), text)


def reference_sql() -> dict[str, str]:
    """Map of query name to its self-contained reference SQL text."""
    files = _files()
    return {name: _expand(text, files).strip() for name, text in sorted(files.items()) if not name.startswith("_")}
