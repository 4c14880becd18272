"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each ``<job>.sql`` file beside the jobs reads the input tables as views named
after them (``card_txns``, ``merchant_catalog``, ...) and returns exactly what
the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    out["population_quantiles"] = population_quantiles_sql(out)
    return out


def population_quantiles_sql(sql: dict[str, str]) -> str:
    """Interpolated quantiles of every numeric feature of the four entity tables."""
    from cardlens.operators.features import (ACQUIRER_COLUMNS, CUSTOMER_COLUMNS,
                                             ISSUER_COLUMNS, MERCHANT_COLUMNS)
    from cardlens.operators.quantiles import NAMING_PROBABILITIES

    tables = {"customer": CUSTOMER_COLUMNS[1:], "merchant": MERCHANT_COLUMNS[1:],
              "issuer": ISSUER_COLUMNS[1:], "acquirer": ACQUIRER_COLUMNS[1:]}
    descriptors = {"mcc", "merchant_name", "primary_network"}
    probs = ", ".join(str(p) for p in NAMING_PROBABILITIES)
    ctes, parts = [], []
    for et, cols in tables.items():
        body = sql[f"{et}_features"].split("\n", 1)[1]
        ctes.append(f"{et}_f AS ({body})")
        for c in cols:
            if c in descriptors:
                continue
            parts.append(
                f"SELECT '{et}' AS entity_type, '{c}' AS feature, unnest([{probs}]) AS q, "
                f"unnest(quantile_cont(CAST(\"{c}\" AS DOUBLE), [{probs}])) AS value "
                f"FROM {et}_f")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)
