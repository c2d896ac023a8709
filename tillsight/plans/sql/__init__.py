"""Reference SQL of the named jobs, for checking results with DuckDB.

Each ``<job>.sql`` file states, over the input tables registered as views
under their own names, what the job of the same name returns.  The tests run
both and compare.  Files starting with an underscore are shared fragments:
``{{sales}}`` in a job file stands for the enriched sales rows of
``_sales.sql``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    fragments, jobs = {}, {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                text = f.read()
            if name.startswith("_"):
                fragments[name[1:-4]] = text
            else:
                jobs[name[:-4]] = text
    for job, text in jobs.items():
        for frag, body in fragments.items():
            text = text.replace("{{" + frag + "}}", "(" + body.strip().rstrip(";") + ")")
        jobs[job] = text
    return jobs
