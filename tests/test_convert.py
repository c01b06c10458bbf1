"""Converters over a made-up landing folder holding every format."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from oracle import assert_same_rows
from marketframe.plans import convert as CP

# Made-up records with a null, a comma, a quote, '&' and a non-ASCII letter.
RECORDS = [
    (1, "AAA", "dividend", 1.5, "2024-01-02", "plain"),
    (2, "B&B", "split", None, "2024-02-30", 'says "hi", twice'),
    (3, "CÉE", "bonus", 2.25, "not a date", None),
]


def _write_folder(root: str) -> None:
    os.makedirs(f"{root}/in/sub", exist_ok=True)
    head = "id,symbol,action,amount,ex_date,remark"

    def csv_field(v):
        if v is None:
            return ""
        s = str(v)
        return '"' + s.replace('"', '""') + '"' if any(c in s for c in ',"') else s

    with open(f"{root}/in/a.b.CSV", "w", encoding="utf-8") as f:
        f.write(head + "\n" + "\n".join(",".join(csv_field(v) for v in r) for r in RECORDS) + "\n")
    with open(f"{root}/in/sub/t.tsv", "w", encoding="utf-8") as f:
        f.write(head.replace(",", "\t") + "\n"
                + "\n".join("\t".join("" if v is None else str(v) for v in r) for r in RECORDS) + "\n")
    objs = [dict(zip(head.split(","), r)) for r in RECORDS]
    with open(f"{root}/in/j.json", "w", encoding="utf-8") as f:
        json.dump(objs, f, indent=1, ensure_ascii=False)
    with open(f"{root}/in/l.JSONL", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(o, ensure_ascii=False) for o in objs) + "\n")
    esc = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
    with open(f"{root}/in/x.xml", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<rows>\n')
        for o in objs:
            cells = "".join(f"<{k}>{''.join(esc.get(ch, ch) for ch in str(v))}</{k}>" for k, v in o.items()
                            if v is not None)
            f.write(f"  <row>{cells}</row>\n")
        f.write("</rows>\n")
    with open(f"{root}/in/notice.pdf", "wb") as f:
        f.write(b"%PDF-1.4 made up")
    with open(f"{root}/in/README", "w") as f:
        f.write("no extension\n")


# Made-up files with columns of their own: reordered, unknown, repeated, differing in case, with values beyond the header.
OWN = {
    "a.csv": 'symbol,id,Id,note x,id\n007,1,,"a, ""b""\n\nc",9\n\nB&B,,5\n,3,,,,extra\n',
    "head.CSV": "id,only header\n",
    "empty.csv": "\n",
    "t.tsv": 'q"\tid\n"x\t4\n\t5\n',
    "j.json": '[{"id": 1.50, "b": null, "B": {"c": [1, 2.0]}},\n {"id": "x", "late": ""}, 7]',
    "bad.json": '[{"id": 1}',
    "l.jsonl": '{"id": 12345678901234567890}\n\n{"flag": true}\n',
    "x.xml": "<rows><row><id>7</id><Id> a &amp; b </Id><e/></row><row><id>8</id><id>9</id></row></rows>",
}


def test_excel_sheet_records(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(CP.excel_to_parquet(spark, data_dir), data_dir, CP.EXCEL_TO_PARQUET_SQL)
