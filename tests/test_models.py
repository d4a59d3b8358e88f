"""Model operators against known answers and brute-force numpy versions.

All inputs are generated inside the tests (made up for the tests).
"""

import io
import math
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketry.sources import workbooks

X3 = [0.0, 1.0, 10.0, 12.0, 30.0, 34.0, 100.0]


def _points(spark, matrix, labels=None, ids=None):
    dims = matrix.shape[1]
    ids = ids or [f"c{i:05d}" for i in range(len(matrix))]
    rows = []
    for i, row in enumerate(matrix):
        rec = [ids[i], float(row[0])] + [float(v) for v in row]
        if labels is not None:
            rec.append(int(labels[i]))
        rows.append(tuple(rec))
    schema = "CustomerID string, monetary double, " + ", ".join(f"f{j} double" for j in range(dims))
    if labels is not None:
        schema += ", label int"
    return spark.createDataFrame(rows, schema).withColumn("h", F.xxhash64("CustomerID"))


def _brute_ward(x, k):
    """Sequential Ward with ties to the smallest ids: merge costs and the k-cluster partition."""
    clusters = {i: ([i], x[i].copy(), 1.0) for i in range(len(x))}
    costs = []
    history = []
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for ai, a in enumerate(keys):
            for b in keys[ai + 1:]:
                ma, ca, na = clusters[a]
                mb, cb, nb = clusters[b]
                cost = na * nb / (na + nb) * float(np.sum((ca - cb) ** 2))
                cand = (cost, min(min(ma), min(mb)), max(min(ma), min(mb)), a, b)
                if best is None or cand < best:
                    best = cand
        cost, _, _, a, b = best
        ma, ca, na = clusters.pop(a)
        mb, cb, nb = clusters.pop(b)
        clusters[min(a, b)] = (ma + mb, (na * ca + nb * cb) / (na + nb), na + nb)
        costs.append(cost)
        history.append({key: sorted(v[0]) for key, v in clusters.items()})
    partition = history[len(x) - 1 - k]
    return costs, sorted(sorted(v) for v in partition.values())


def _blobs(rng, n_per=60):
    centers = np.array([[0, 0, 0], [8, 0, 0], [0, 8, 0], [8, 8, 0]], dtype=float)
    parts, truth = [], []
    for c, center in enumerate(centers):
        block = rng.normal(center, 0.5, size=(n_per, 3))
        share = rng.uniform(0, 1, size=(n_per, 1))
        block = np.hstack([block, np.full((n_per, 1), 3.0), share, 1 - share])
        parts.append(block)
        truth += [c] * n_per
    return np.vstack(parts), np.array(truth)


def _same_grouping(a, b):
    pairs = {(x, y) for x, y in zip(a, b)}
    return len(pairs) == len(set(a)) == len(set(b))


def _simulate_summaries(seed, n=20000):
    """Purchase histories drawn from BG/NBD and Gamma-Gamma with known parameters."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        age = rng.uniform(180, 365)
        rate = rng.gamma(0.8, 1 / 40.0)
        drop = rng.beta(0.8, 2.5)
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / rate)
            if t > age:
                break
            x += 1
            last = t
            if rng.uniform() < drop:
                break
        m = 0.0
        if x > 0:
            nu = rng.gamma(4.0, 1 / 15.0)
            m = rng.gamma(6.0 * x, 1 / (nu * x))
        rows.append((i, x, last, age, m))
    return rows


def _workbook(rows, second_sheet=False):
    """A small workbook with shared and inline strings (made up for the test)."""
    shared = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    cells = []
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    cells.append(f'<row r="1">{header}</row>')
    for number, row in rows:
        parts = []
        for i, value in enumerate(row):
            ref = f"{chr(65 + i)}{number}"
            if value is None:
                continue
            if isinstance(value, str) and value.startswith("="):
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{value[1:]}</t></is></c>')
            elif isinstance(value, str):
                shared.append(value)
                parts.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells.append(f'<row r="{number}">{"".join(parts)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = '<sheet name="Lines" sheetId="1" r:id="rId1"/>' + ('<sheet name="Notes" sheetId="2" r:id="rId3"/>' if second_sheet else "")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
            '<Relationship Id="rId3" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet2.xml"/>'
            '</Relationships>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData><row r=\"1\"><c r=\"A1\" t=\"inlineStr\"><is><t>note</t></is></c></row></sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_decode_by_content_and_list_unreadable_files(spark):
    good = _workbook([
        (2, ["5001", "S1", " Mug ", 3, 45658.5, 2.5, 104233.0, " France "]),
        (3, ["=5002", "S2", None, 1, "2025-01-02 08:30:00", 1.25, "104234", None]),
    ], second_sheet=True)
    uploads = spark.createDataFrame([("in/a.csv", good), ("in/b.xlsx", good[: len(good) // 2])],
                                    "path string, content binary")
    decoded = workbooks.decode_workbooks(uploads).persist()
    lines = {r.row: r for r in workbooks.decoded_lines(decoded).collect()}
    assert set(lines) == {2, 3}
    assert lines[2].Description == " Mug " and lines[2].Country == " France "
    assert lines[2].CustomerID == "104233" and lines[3].CustomerID == "104234"
    assert lines[2].InvoiceDate.isoformat() == "2025-01-01T12:00:00"
    assert lines[3].InvoiceDate.isoformat() == "2025-01-02T08:30:00"
    assert lines[3].InvoiceNo == "5002" and lines[3].Description is None and lines[3].Country is None
    assert [r.path for r in workbooks.unreadable_files(decoded).collect()] == ["in/b.xlsx"]


def test_one_bad_cell_and_equal_paths_lose_no_line(spark):
    first = _workbook([(2, ["1", "S", "", 3, "tomorrow", 2.5, 7.0, "x"]), (3, ["2", "S", "b", 1, 45658.5, 1.0, 7.0, "x"])])
    second = _workbook([(2, ["3", "S", "c", 1, 45658.5, 1.0, 7.0, "x"])])
    decoded = workbooks.decode_workbooks(spark.createDataFrame([("a", first), ("a", second)], "path string, content binary"))
    lines = sorted(workbooks.decoded_lines(decoded).collect(), key=lambda r: r.InvoiceNo)
    assert [r.InvoiceNo for r in lines] == ["1", "2", "3"]
    assert lines[0].InvoiceDate is None and lines[0].Description is None and lines[0].Quantity == 3
    assert [(r.path, r.row, r.error.split(":")[0]) for r in workbooks.unreadable_cells(decoded).collect()] == [("a", 2, "InvoiceDate")]
