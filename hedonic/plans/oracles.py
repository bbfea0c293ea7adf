"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB over views named after the
raw tables, what the job of the same name returns; tests run both and
compare. Files starting with ``_`` are shared fragments. Placeholders:

* ``{clean_training_sales}``: the cleaned-sales CTE (column drops, exact
  de-duplication, null fills, required attributes present);
* ``{split_h}``: the key hash in [0, 1) that splits training and holdout;
* ``{strict_int:<column>}``: text to int when it is a whole 32-bit number;
* ``{label_pairs}``: pairwise-complete (label, attribute) values and their
  covariance and correlation.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Cleaned sales: the 13 weak predictors dropped, exact copies removed, the
# null fills the dictionary configures applied, rows missing a required
# attribute dropped.
CLEAN_TRAINING_SALES = """clean_training_sales AS (
  SELECT * REPLACE (
    coalesce(Alley, (SELECT null_fill FROM column_spec WHERE column_name = 'Alley')) AS Alley,
    coalesce(PoolQC, (SELECT null_fill FROM column_spec WHERE column_name = 'PoolQC')) AS PoolQC,
    coalesce(Fence, (SELECT null_fill FROM column_spec WHERE column_name = 'Fence')) AS Fence,
    coalesce(MiscFeature, (SELECT null_fill FROM column_spec WHERE column_name = 'MiscFeature')) AS MiscFeature,
    coalesce(FireplaceQu, (SELECT null_fill FROM column_spec WHERE column_name = 'FireplaceQu')) AS FireplaceQu)
  FROM (SELECT DISTINCT * EXCLUDE (MSSubClass, OverallCond, BsmtFinSF2, LowQualFinSF, BsmtHalfBath,
                                   BedroomAbvGr, EnclosedPorch, ThreeSsnPorch, ScreenPorch, PoolArea,
                                   MiscVal, MoSold, YrSold)
        FROM home_sales)
  WHERE LotArea IS NOT NULL AND OverallQual IS NOT NULL AND YearBuilt IS NOT NULL
    AND YearRemodAdd IS NOT NULL AND BsmtFinSF1 IS NOT NULL AND TotalBsmtSF IS NOT NULL
    AND FirstFlrSF IS NOT NULL AND SecondFlrSF IS NOT NULL AND GrLivArea IS NOT NULL
    AND FullBath IS NOT NULL AND HalfBath IS NOT NULL AND TotRmsAbvGrd IS NOT NULL
    AND Fireplaces IS NOT NULL AND GarageCars IS NOT NULL AND GarageArea IS NOT NULL
    AND WoodDeckSF IS NOT NULL AND OpenPorchSF IS NOT NULL)"""

# First 8 hex digits of md5('42:<Id>') as an unsigned integer over 2^32.
SPLIT_H = "(('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"

_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
STRICT_INT = ("(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)")


def strict_int(column: str) -> str:
    t = _TRIMMED.format(c=column)
    return STRICT_INT.format(t=t)


def render(text: str) -> str:
    text = text.replace("{clean_training_sales}", CLEAN_TRAINING_SALES)
    text = text.replace("{split_h}", SPLIT_H)
    if "{label_pairs}" in text:
        text = text.replace("{label_pairs}", (SQL_DIR / "_label_pairs.sql").read_text().strip())
    return re.sub(r"\{strict_int:(\w+)\}", lambda m: strict_int(m.group(1)), text)


def load_oracles() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {p.stem: render(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.name.startswith("_")}
