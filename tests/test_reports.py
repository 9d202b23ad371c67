"""Report lines: every figure a line states equals the figure query, titles
carry the run date, and sizes are rounded to two decimals."""

from __future__ import annotations

import datetime as _dt
import re

from batchledger import schemas
from batchledger.operators import cloud as C
from batchledger.operators import reports as P
from batchledger.operators import summary as M
from batchledger.plans import views
from batchledger.sources.tables import load_inventory
from tests import builders as B
from tests.test_reconcile import CUTOUTS_AZ, CUTOUTS_LTS, DEVELOPED_AZ, DEVELOPED_LTS, UPLOADS_AZ, UPLOADS_LTS

AS_OF = _dt.date(2025, 6, 30)


def _reconciled(spark):
    fill = {"HasMatching": True, "FormatType": "new", "IsPreprocessed": False}
    details = {
        "lts_uploads": B.from_csv(spark, UPLOADS_LTS, schemas.LTS_UPLOADS, fill),
        "cloud_uploads": B.from_csv(spark, UPLOADS_AZ, schemas.CLOUD_UPLOADS, fill),
        "lts_developed": B.from_csv(spark, DEVELOPED_LTS, schemas.LTS_DEVELOPED, fill),
        "cloud_developed": B.from_csv(spark, DEVELOPED_AZ, schemas.CLOUD_DEVELOPED),
        "lts_cutouts": B.from_csv(spark, CUTOUTS_LTS, schemas.LTS_CUTOUTS, fill),
        "cloud_cutouts": B.from_csv(spark, CUTOUTS_AZ, schemas.CLOUD_CUTOUTS),
    }
    return views.reconciled(details, B.locations(spark))


def test_summary_report(spark):
    rec = _reconciled(spark)
    rows = P.summary_report(M.storage_totals(rec.uploads, rec.developed, rec.cutouts), AS_OF).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2, 3]
    assert rows[0].stage is None and rows[0].size_tib is None and "2025-06-30" in rows[0].line
    expected = {"Uploads": round(360 / 1024, 2), "Developed": round(38 / 1024, 2), "Cutouts": round(9 / 1024, 2)}
    assert {r.stage: r.size_tib for r in rows[1:]} == expected
    for r in rows[1:]:
        assert r.stage in r.line and f"{r.size_tib:.2f}" in r.line and "TiB" in r.line


def test_actionable_report(spark):
    rec = _reconciled(spark)
    status = views.status_of(rec, B.versions(spark), AS_OF)
    rows = P.actionable_report(M.backlog_counts(status), M.archive_gap_counts(status), M.image_totals(status), AS_OF)
    rows = rows.orderBy("position").collect()
    assert rows[0].position == 0 and rows[0].figure is None and "2025-06-30" in rows[0].line
    figures = {r.figure: r.value for r in rows[1:]}
    assert figures == {
        "not_preprocessed": 3, "preprocessed_unknown": 0, "not_processed": 5, "processed_unknown": 1,
        "uploads_gap": 2, "developed_gap": 2, "cutouts_gap": 1, "uploaded_images": 36, "developed_images": 34,
    }
    assert [r.position for r in rows] == list(range(10))
    for r in rows[1:]:
        assert re.search(rf"\b{r.value}\b", r.line)


def test_lifecycle_report(spark, small_dir):
    totals = C.lifecycle_totals(views.cloud_view(load_inventory(spark, small_dir)).stats)
    want = {r.lifecycle: (r.batch_count, r.size_tib) for r in totals.collect()}
    rows = P.lifecycle_report(totals).orderBy("position").collect()
    assert [r.lifecycle for r in rows] == ["unpreprocessed", "preprocessed", "unprocessed", "processed"]
    for r in rows:
        count, size = want[r.lifecycle]
        m = re.fullmatch(rf"Found (\d+) {r.lifecycle} batches with total size of ([0-9.]+) TiB", r.line)
        assert m and int(m.group(1)) == count
        assert abs(float(m.group(2)) - size) <= 1e-9 * max(abs(size), 1e-300)
