"""Generate landed tables from small pools of edge-case values, forcing ties and key collisions.

All names, codes and malformed strings are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from tallyhouse.functions.files import (
    XLS_MIME_TYPE,
    GOOGLE_SHEET_MIME_TYPE,
    XLSX_MIME_TYPE,
)
from tallyhouse.schemas import COUNT_COLUMNS, RECON_COLUMNS
from tests.support import append_rows
from tests.workbooks import make_csv_bytes, make_legacy_bytes, make_xlsx_bytes

NBSP = "\N{NO-BREAK SPACE}"
BLANKS = [None, "", " ", "NA", " n/a\t", "#N/A", "NULL", "None", f"nan{NBSP}"]
NUMBERS = [
    *(["0", "1", "-1", "2,5", "-2.5", "  10.000"] * 5),
    *(
        "-0",
        "1.234,56",
        "1,234.56",
        "1.234.567",
        "1e3",
        "1e999",
        ".5",
        "5.",
        "+5",
        "0.125",
    ),
    *(
        "1d",
        "0x10",
        "inf",
        "1_000",
        "R$ 5",
        "1,2,3",
        "٣",
        f"{NBSP}7\n",
        "1 0",
        "-",
        ",",
    ),
]
TIMES = [
    *(
        f"{day} {time_of_day}"
        for day in ("08/03/2025", "9/3/2025", "02/11/2025", "01/06/2024", "2/11/2024")
        for time_of_day in ("00:10:00", "2:00", "02:30:00", "03:00:01", "23:45:00")
    ),
    *(
        "01/11/2024 23:59:59",
        "02/11/2024",
        "03/10/25",
        f" 5/10/2025 8:00{NBSP}",
        "1/1/1900",
    ),
    *(
        "31/02/2025",
        "11/23/2025",
        "2025-11-03",
        "45000.5",
        "01/01/2200",
        "1/1/25 10:00",
    ),
    *(
        "01/10/2025 24:00:00",
        "01/10/2025 10:00:60",
        "01/10/2025  10:00",
        "1/10/2025 1:2:3",
    ),
]
TEXTS = [
    *(
        "Telha ondulada",
        "TELHA  ONDULADA ",
        "Lâmpada",
        "La\N{COMBINING CIRCUMFLEX ACCENT}mpada",
    ),
    *(
        'Tubo 3/4", longo',
        "linha\nnova",
        "fim\r\nde linha\r",
        "a\\",
        '\\"',
        "#1",
        "***",
        "📦",
        "na",
    ),
]
VALUE_POOLS = {
    "almox": ["1", "01", f" 1{NBSP}"],
    "endereco": ["A-1-1", "a-1-1", "A-1-2", " B-2-1", "doca", "A--1", "A-1-1-1"],
    "item_id": ["7", "7", "07", "10", "9", " 9 "],
    "lote": ["", "", "L1"],
    "id": ["1", "2", " 2", "02"],
    "descricao": TEXTS,
    "motivo": TEXTS,
    "status": ["Conciliado", " Pendente "],
    "situacao": ["Correto", " CORRETO", "Considerado", "desconsiderado\t", "outro"],
    "colaborador": [
        "ZUL (01)",
        " ZUL (01) ",
        "ZULA(01)",
        "ZUL (1)",
        "(2)",
        "QOB (x)",
        "A (3) (4)",
    ],
    "data_contagem": TIMES,
    **dict.fromkeys(
        ["qtd_erp", "qtd_wms", "qtd_fisico", "qtd_dif", "valor_dif"], NUMBERS
    ),
}
HEADINGS = {
    "almox": ["Almox"],
    "endereco": ["Endereço", "ENDERECO"],
    "item_id": ["Item", f" ÍTEM{NBSP}"],
    "descricao": ["Descrição"] * 8 + ["DESCRICAO", "Descric\N{COMBINING CEDILLA}ão"],
    "qtd_wms": ["Qtd. WMS", "Qtd._WMS", "qtd\n_wms"],
    "qtd_fisico": ["Qtd. Físico"],
    "qtd_dif": ["Qtd. Dif.", "Qtd._Dif."],
    "qtd_erp": ["Qtd. ERP", "QTD._ERP"],
    "valor_dif": ["Valor Dif.", "Valor_Dif."],
    "lote": ["Lote"],
    "situacao": ["Situação"],
    "colaborador": ["Colaborador"],
    "data_contagem": ["Data contagem", "DATA-CONTAGEM"],
    "id": ["ID"],
    "status": ["Status"],
    "motivo": ["Motivo"],
}
UNEXPECTED_HEADINGS = [
    None,
    "",
    "NA",
    "%",
    "Unnamed: 0",
    "Nº 2ª via",
    "ITEM ID",
    "Lote",
    "Valor Dif.",
]
FILE_NAMES = [
    *(
        "Contagem021125_loja-a.xlsx",
        "CONTAGEM090325_LOJA-B.XLSX",
        "Contagem310225.xlsx",
    ),
    *(
        "saldos_2025-11-02_loja-A.xlsx",
        "saldos_2025-03-09_LOJA-b.xlsx",
        "saldos_2025-11-02.xlsx",
    ),
    *(
        "saldos_2024-02-28_loja-A.xlsx",
        "saldos_2025-02-30_2025-01-01.xlsx",
        "x20251109.xlsx",
    ),
    *("1899-01-01_010125_loja-.xlsx", "Contagem021125_loja-A", "antigo.v2.XLS", None),
]
DAYS = [date(2025, 11, 2), date(2025, 12, 2), date(2025, 12, 3), date(2025, 1, 1)]
DAYS += [
    date(2024, 12, 31),
    date(2026, 1, 1),
    *(date(2025, 3, day) for day in (8, 9, 10, 14, 17)),
]
UPLOAD_TIMES = [
    datetime(2024, 2, 29, 9),
    datetime(2025, 2, 28),
    datetime(2025, 3, 9, 2, 30),
]
UPLOAD_TIMES += [
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 4, 23, 59),
    datetime(2026, 3, 10),
]
LOAD_TIMES = [
    *UPLOAD_TIMES[2:],
    datetime(2026, 1, 1, 6),
    UPLOAD_TIMES[2] + timedelta(microseconds=999_999),
]
AMOUNTS = [
    0.0,
    0.0,
    0.0,
    -0.0,
    1.0,
    -1.0,
    2.5,
    -4.0,
    10.0,
    1e7,
    None,
    math.nan,
    -math.inf,
]


def write_edge_case_tables(root, seed=1):
    """Write each table in random row order as three part files and return the root path."""
    rng = random.Random(seed)
    tables = _generate_tables(rng)
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_rows(root, table_name, rows[part::3])
    return str(root)


def _generate_tables(rng):
    def make_cell(column):
        return rng.choice(
            BLANKS if rng.random() < 0.08 else VALUE_POOLS.get(column, TEXTS)
        )

    def make_records(file_id, columns):
        return [
            {"file_id": file_id, "row_idx": row_idx}
            | {
                name: rng.choice(BLANKS) if row_idx % 17 == 5 else make_cell(name)
                for name in columns
            }
            for row_idx in range(rng.choice([0, 1, 8, 40, 90]))
        ]

    def make_sheet(columns):
        columns = [
            name for name in rng.sample(columns, len(columns)) if rng.random() > 0.04
        ]
        header = [rng.choice(HEADINGS[name]) for name in columns]
        for heading in rng.sample(UNEXPECTED_HEADINGS, rng.choice([0, 0, 3])):
            position = rng.randrange(len(header))
            header.insert(position, heading)
            columns.insert(position, "stray")
        data_rows = [
            [make_cell(name) for name in columns]
            for _ in range(rng.choice([0, 2, 12, 60]))
        ]
        malformed_rows = [
            None,
            [],
            ["NA"],
            header,
            header[:2],
            [None] * len(header) + ["rodapé"],
        ]
        preamble_rows = [["Item"]] * rng.choice([1, 1, 1, 1, 1, 1, 0, 29, 30])
        return [
            *preamble_rows,
            header,
            *data_rows,
            *rng.sample(malformed_rows, rng.randrange(4)),
        ]

    def make_listing(folder, file_ids, default_mime_type):
        mime_types = [default_mime_type] * 12 + [
            GOOGLE_SHEET_MIME_TYPE.upper(),
            XLSX_MIME_TYPE,
            XLS_MIME_TYPE,
            None,
        ]
        return [
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": rng.choice(FILE_NAMES),
                "mime_type": rng.choice(mime_types),
                "trashed": rng.random() < 0.08,
                "modified_at": rng.choice(UPLOAD_TIMES),
            }
            for file_id in file_ids
            if rng.random() > 0.05
        ]

    def make_contents(file_ids, make_bytes):
        valid = [make_bytes() for _ in file_ids]
        edge_cases = [
            None,
            b"",
            valid[0][: len(valid[0]) // 2],
            b"<html/>",
            valid[0],
            valid[0],
        ]
        return [
            {"file_id": i, "content": content}
            for i, content in zip(file_ids, edge_cases + valid)
        ]

    def make_history_row(line_no):
        return {name: make_cell(name) for name in RECON_COLUMNS} | {
            "line_no": line_no,
            "dt_inventario": rng.choice([*DAYS, None]),
            "loja": rng.choice(["A", "A", "A", "B", "a", None, f"S{line_no % 40}"]),
            "ingestion_ts": rng.choice([*LOAD_TIMES, None]),
            **{
                name: rng.choice(AMOUNTS)
                for name in VALUE_POOLS
                if name.startswith(("qtd", "valor"))
            },
        }

    count_lines = [
        row for file_id in range(40) for row in make_records(file_id, COUNT_COLUMNS)
    ]
    count_lines += [row | {"row_idx": row["row_idx"] + 100} for row in count_lines[::9]]
    count_lines += [
        row | {"file_id": row["file_id"] + 40, "row_idx": 500 - row["row_idx"]}
        for row in count_lines
        if row["file_id"] < 5
    ]
    recon_lines = [
        row
        for file_id in range(200, 240)
        for row in make_records(file_id, RECON_COLUMNS)
    ]
    columns_by_file = {
        i: COUNT_COLUMNS if i < 100 else RECON_COLUMNS for i in range(42, 138)
    }
    return {
        "folder_files": [
            *make_listing("counts", range(50), GOOGLE_SHEET_MIME_TYPE),
            *make_listing("counts", range(50, 100), XLSX_MIME_TYPE),
            *make_listing("recon", range(100, 140), XLSX_MIME_TYPE),
            *make_listing("recon_iso", range(200, 242), XLSX_MIME_TYPE),
            *make_listing("legacy", range(300, 332), XLS_MIME_TYPE),
            *make_listing("converted", range(400, 432), XLSX_MIME_TYPE),
        ],
        "count_lines": count_lines,
        "online_headings": [
            {"file_id": 3, "lote": "LOTE "},
            {"file_id": 7, "situacao": "Status"},
        ],
        "sheet_rows": [
            {"file_id": file_id, "row_idx": row_idx, "cells": cells}
            for file_id, columns in columns_by_file.items()
            for row_idx, cells in enumerate(make_sheet(columns))
            if rng.random() > 0.03
        ],
        "recon_lines": recon_lines + recon_lines[::7],
        "base_history": [make_history_row(line_no) for line_no in range(1200)],
        "legacy_workbooks": make_contents(
            range(300, 330), lambda: make_legacy_bytes(make_sheet(COUNT_COLUMNS))
        ),
        "xlsx_workbooks": make_contents(
            range(400, 430), lambda: make_xlsx_bytes(make_sheet(COUNT_COLUMNS))
        ),
        "history_exports": make_contents(
            range(500, 512), lambda: make_csv_bytes(map(make_history_row, range(20)))
        ),
    }
