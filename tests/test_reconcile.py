"""Reconciliation of hand-written detail tables into the status table and
its summary figures."""

from __future__ import annotations

import datetime as _dt

import pytest

from batchledger import schemas
from batchledger.operators import reconcile as R
from batchledger.operators import summary as M
from batchledger.plans import views
from tests import builders as B

AS_OF = _dt.date(2025, 6, 30)

UPLOADS_LTS = """path,batch,raw_count,jpg_count,developed_lts_loc,totalSizeGiB
lts_a,MD_2024-04-27,10,2,lts_a,100
lts_a,MD_2024-06-01,8,0,lts_a,80
lts_b,MD_2024-06-01,9,0,lts_a,90
lts_a,MD_2024-06-03,5,0,,50
lts_b,MD_2024-06-03,5,0,,50
lts_a,NC_2024-07-22,0,4,,1
lts_a,NC_2024-08-01,0,0,,0
lts_b,TX_2024-10-12,6,0,,60"""
UPLOADS_AZ = """path,batch,raw_count,jpg_count,totalSizeGiB
azure,MD_2024-04-27,11,2,110
azure,MD_2024-06-03,5,0,50
azure,NC_2024-07-22,7,0,70"""
DEVELOPED_LTS = """path,batch,images,metadata,meta_masks,UnProcessed,ImagesFolderSizeGiB,MetadataFolderSizeGiB,MetaMasksFolderSizeGiB
lts_a,MD_2024-04-27,10,10,10,false,10,1,2
lts_a,MD_2024-06-01,8,0,0,true,8,0,0
lts_b,MD_2024-06-01,7,7,7,false,7,1,1
lts_a,NC_2024-12-16,3,3,3,false,3,1,1
lts_b,NC_2024-12-16,3,3,3,false,3,1,1
lts_c,NC_2024-12-16,3,3,3,false,3,1,1
lts_a,TX_2023-01-05,0,0,0,true,0,0,0
lts_a,TX_2023-02-06,0,2,0,true,0,1,0
lts_a,TX_2023-03-07,4,0,0,true,4,0,0
lts_b,TX_2023-03-07,2,1,1,false,2,1,1"""
DEVELOPED_AZ = """path,batch,images,metadata,meta_masks,ImagesFolderSizeGiB,MetadataFolderSizeGiB,MetaMasksFolderSizeGiB,UnProcessed
azure,MD_2024-04-27,10,10,10,10,1,2,false
azure,NC_2024-12-16,3,3,3,3,1,1,false
azure,TX_2023-01-05,9,9,9,9,1,1,false
azure,TX_2023-02-06,4,4,4,4,1,1,false
azure,TX_2024-10-12,6,0,0,6,0,0,true"""
CUTOUTS_LTS = """path,batch,jpg_count,png_count,json_count,mask_count,jpg_size_gib,png_size_gib,json_size_gib,mask_size_gib
lts_a,MD_2024-04-27,20,20,20,20,1,2,1,1
lts_a,MD_2024-06-01,5,5,5,5,1,1,1,1
lts_b,MD_2024-06-01,5,5,5,5,1,1,1,1
lts_a,TX_2024-10-12,0,0,0,0,0,0,0,0"""
CUTOUTS_AZ = """path,batch,jpg_count,png_count,json_count,mask_count,jpg_size_gib,png_size_gib,json_size_gib,mask_size_gib
azure,MD_2024-06-01,5,5,5,5,1,1,1,1
azure,NC_2022-02-11,2,2,2,2,1,1,1,1
azure,TX_2024-10-12,3,3,3,3,1,1,1,1"""
STATUS = """batch,developed_lts,developed_azure,preprocessed,processed,state,date,developed_jpgs,upload_raws,upload_lts,upload_azure,cutouts_lts,cutouts_azure,bbot_version
MD_2024-04-27,true,true,true,true,MD,2024-04-27,10,10,true,true,true,false,v2.0
MD_2024-06-01,true,false,true,true,MD,2024-06-01,7,8,true,false,,,
MD_2024-06-03,false,false,false,false,MD,2024-06-03,,5,false,true,,,v3.0
NC_2022-02-11,,,false,,NC,2022-02-11,,,,,false,true,v2.0
NC_2024-07-22,false,false,false,false,NC,2024-07-22,,7,false,true,,,v3.0
NC_2024-12-16,false,true,true,true,NC,2024-12-16,3,,,,,,v3.1
TX_2023-02-06,true,true,true,false,TX,2023-02-06,4,,,,,,v2.0
TX_2023-03-07,true,false,true,false,TX,2023-03-07,4,,,,,,v2.0
TX_2024-10-12,false,true,true,false,TX,2024-10-12,6,6,true,false,,,"""


@pytest.fixture(scope="module")
def details(spark):
    fill_dev = {"HasMatching": True, "FormatType": "new"}
    return {
        "lts_uploads": B.from_csv(spark, UPLOADS_LTS, schemas.LTS_UPLOADS, {"IsPreprocessed": False}),
        "cloud_uploads": B.from_csv(spark, UPLOADS_AZ, schemas.CLOUD_UPLOADS, {"IsPreprocessed": False}),
        "lts_developed": B.from_csv(spark, DEVELOPED_LTS, schemas.LTS_DEVELOPED, fill_dev),
        "cloud_developed": B.from_csv(spark, DEVELOPED_AZ, schemas.CLOUD_DEVELOPED),
        "lts_cutouts": B.from_csv(spark, CUTOUTS_LTS, schemas.LTS_CUTOUTS, fill_dev),
        "cloud_cutouts": B.from_csv(spark, CUTOUTS_AZ, schemas.CLOUD_CUTOUTS),
    }


@pytest.fixture(scope="module")
def rec(spark, details):
    return views.reconciled(details, B.locations(spark))


@pytest.fixture(scope="module")
def status(spark, rec):
    return views.status_of(rec, B.versions(spark), AS_OF)


def test_status_table(spark, status):
    want = {tuple(r) for r in B.from_csv(spark, STATUS, schemas.BATCH_STATUS).collect()}
    got = {tuple(r) for r in status.collect()}
    assert got == want
    assert status.columns == schemas.BATCH_STATUS.names


def test_removed_batches(rec):
    removed = {(r.stage, r.batch) for r in R.drop_empty_batches(rec.uploads_joined, rec.developed_joined,
                                                               rec.cutouts_joined).collect()}
    assert removed == {("uploads", "NC_2024-08-01"), ("developed", "TX_2023-01-05"), ("cutouts", "TX_2024-10-12")}


def test_dedupe_rules(spark, details):
    ups = {(r.path, r.batch) for r in R.dedupe_uploads(details["lts_uploads"]).collect()}
    assert ("lts_a", "MD_2024-06-01") in ups and ("lts_b", "MD_2024-06-01") not in ups
    assert not any(b == "MD_2024-06-03" for _, b in ups)
    dev = {r.batch: r.path for r in R.dedupe_developed(details["lts_developed"], B.locations(spark)).collect()}
    assert dev["MD_2024-06-01"] == "lts_b" and dev["TX_2023-03-07"] == "lts_a"
    assert "NC_2024-12-16" not in dev
    assert R.developed_duplicates(details["lts_developed"]).count() == 7


def test_backfill(details):
    rows = {r.batch: r for r in R.upload_backfill(R.dedupe_uploads(details["lts_uploads"]),
                                                   details["cloud_uploads"]).collect()}
    assert (rows["NC_2024-07-22"].path, rows["NC_2024-07-22"].raw_count, rows["NC_2024-07-22"].totalSizeGiB) == ("azure", 7, 70.0)
    assert rows["MD_2024-04-27"].path == "lts_a"


def test_summaries(rec, status):
    by_state = {r.state: (r.not_processed, r.processed_count) for r in M.processed_by_state(status).collect()}
    assert by_state == {"MD": (1, 2), "NC": (1, 1), "TX": (3, 0)}
    storage = {r.stage: round(r.size_tib * 1024, 9) for r in M.storage_totals(rec.uploads, rec.developed, rec.cutouts).collect()}
    assert storage == {"uploads": 360, "developed": 38, "cutouts": 9}
    gaps = {r.stage: r.batches for r in M.archive_gap_counts(status).collect()}
    assert gaps == {"uploads": 2, "developed": 2, "cutouts": 1}
    assert tuple(M.backlog_counts(status).collect()[0]) == (3, 0, 5, 1)
    assert tuple(M.image_totals(status).collect()[0]) == (36, 34)


def test_status_properties(status):
    rows = status.collect()
    assert len({r.batch for r in rows}) == len(rows)
    assert all(r.preprocessed is not None for r in rows)
