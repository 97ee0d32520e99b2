"""Random input tables covering edge cases: nulls, whitespace padding, duplicates, ties and corrupt files.

All data is synthetic, including the corrupted text and files.
"""

import csv
import io
from random import Random

import pyarrow as pa

from chalklake.schema import FACT_COLUMNS
from tests.support import tables
from tests.support.tables import (
    CHANGE_HEADING,
    LABEL_HEADING,
    SCORE_HEADING,
    Cells,
    timestamp_at_hour,
)
from tests.support.xlsx import rows_xml, make_workbook

# U+FF5E sorts before U+1D7D8 by code point, but after it in UTF-16.
_WIDE, _ASTRAL = "\uff5e", "\U0001d7d8"
_BLANKS = [None, "", "  ", "Tidak Diketahui"]
_PROVINCES = ["Utara", "Rémba", "01", "Kep. A/B", "50% d'or=x:y"]
_DISTRICTS = [
    "Kota Alfa",
    "Kota Beta",
    "Kab. Gamma Hulu",
    f"Kota {_WIDE}",
    f"Kota {_ASTRAL}",
]
_CODES = ["A.1", "A.2.1", "B.1", "C.1", "D.1", "D.10", "E.1"]
_LABELS = ["Baik", "Sedang", "Kurang", "Tinggi", "Rendah"]
_EDGE_CASE_VALUES = {
    "provinsi": [*_BLANKS, " UTARA ", "RÉMBA", "Utara\t", "1"],
    "kabupaten_kota": [*_BLANKS, " kota alfa", "Kota\xa0Alfa", "Kta Bet", "Kab. Gamma"],
    "kode_sekolah": [None, "", "0003", "3", "P0001", _WIDE, _ASTRAL],
    "nama_satuan_pendidikan": [*_BLANKS, ' SD "Élan", 2 ', "SD 3", "x" * 400],
    "jenis_satuan_pendidikan": [None, "", "sd", "SD ", "SLB"],
    "status_satuan_pendidikan": [None, " NEGERI", "swasta ", "Negeri\t"],
    "indikator": [None, "", 'A.1\nLiterasi, "baru"'],
    "kode_indikator": [None, "", "A", "a.1", "A.1\n", "A.1\nLiterasi", "A..1", "Z.9"],
    "label_capaian": [
        *_BLANKS,
        " BAIK ",
        "Baik\t",
        "\xa0Kurang",
        "Capaian Tidak Tersedia",
        _WIDE,
        _ASTRAL,
    ],
    "nilai_capaian": [
        None,
        "",
        "-",
        "<5",
        "61.5%",
        "007",
        "4e1",
        "100",
        "100,01",
        "0",
        " 1,5 ",
        "5.",
        "\u0665",
        "5\n",
    ],
    "perubahan_capaian": [
        None,
        " TURUN ",
        "Naik",
        "tetap",
        "-0",
        "-0,0",
        "+2",
        "--1",
        "-1234,5",
        "Tidak Tersedia",
    ],
    "catatan": [
        "",
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "#hash",
        " padded ",
        "y" * 5000,
    ],
}


def _random_fact(rng: Random) -> dict:
    # Skew the data so that one school has about a third of the rows.
    school_id = 0 if rng.random() < 0.3 else rng.randrange(40)
    code = rng.choice(_CODES)
    base_row = {
        "provinsi": _PROVINCES[school_id % 5],
        "kabupaten_kota": _DISTRICTS[school_id // 8],
        "kode_sekolah": f"{school_id:04d}",
        "nama_satuan_pendidikan": f"SD {school_id}",
        "jenis_satuan_pendidikan": ["SD", "SD", "SD", "SMP"][school_id % 4],
        "status_satuan_pendidikan": ["Negeri", "Swasta"][school_id % 2],
        "indikator": f"{code} Nama",
        "kode_indikator": code,
        "label_capaian": rng.choice(_LABELS),
        "nilai_capaian": f"{rng.gauss(55, 12):.1f}".replace(".", rng.choice(".,")),
        "perubahan_capaian": f"{rng.gauss(0, 3):.2f}",
        "catatan": None,
    }
    return {
        name: (
            rng.choice(_EDGE_CASE_VALUES[name])
            if rng.random() < 0.08
            else base_row[name]
        )
        for name in base_row
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20


def _random_bronze(rng: Random) -> pa.Table:
    rows = [_random_fact(rng) for _ in range(900)]
    padded_rows = [row | {"provinsi": f" {row['provinsi'] or ''}"} for row in rows[:40]]
    return tables.make_facts(
        *_add_duplicates(rng, rows + padded_rows), dict.fromkeys(FACT_COLUMNS)
    )


def _random_prior_silver(rng: Random) -> pa.Table:
    normalized_columns = (
        "provinsi",
        "kabupaten_kota",
        "nama_satuan_pendidikan",
        "label_capaian",
    )
    rows = [_random_fact(rng) for _ in range(500)]
    rows = [
        row
        | {
            name: (row[name] or "").strip(" ").lower() or "tidak diketahui"
            for name in normalized_columns
        }
        for row in rows
    ]
    shifted_codes = {
        f"{school_id:04d}": f"{school_id + 1:04d}" for school_id in range(20, 24)
    }
    rows = [
        row
        | {"kode_sekolah": shifted_codes.get(row["kode_sekolah"], row["kode_sekolah"])}
        for row in rows
    ]
    return tables.make_facts(*_add_duplicates(rng, rows))


def _random_revisions(rng: Random) -> pa.Table:
    rows = []
    for revision_id in rng.sample(range(-50, 1000), 300):
        revised_hour = rng.choice([0, 0.25, 0.5, 0.75, 1, 1.5, 23.99, 24, 800, 1500])
        timestamps = {
            "revised_at": (
                None if rng.random() < 0.1 else timestamp_at_hour(revised_hour)
            ),
            "received_at": timestamp_at_hour(
                revised_hour + rng.choice([0, 1, 24, 24.01, 700])
            ),
        }
        withdrawn = rng.choice([False, False, False, None, True])
        rows.append(
            {
                "revision_id": revision_id,
                **timestamps,
                "withdrawn": withdrawn,
                **_random_fact(rng),
            }
        )
    return tables.revisions(*_add_duplicates(rng, rows))


def _random_sheet(rng: Random) -> dict[int, Cells]:
    id_headings = [
        "Provinsi",
        "Kabupaten/Kota",
        "Nama Satuan Pendidikan",
        "Jenis Satuan Pendidikan",
        "No",
        "No. Urut",
    ]
    lower_header = rng.sample(id_headings, rng.randrange(4))
    top_header, id_count = [None] * len(lower_header), len(lower_header)
    for heading in rng.choices(
        ["A.1 Literasi", " A.2 Angka\xa0", "B.1\nIklim kelas", "C|1 x", "7"], k=3
    ):
        metrics = rng.sample(
            [LABEL_HEADING, SCORE_HEADING, CHANGE_HEADING, "Peringkat"],
            rng.randint(1, 3),
        )
        top_header += [heading] + [rng.choice([None, ""])] * (len(metrics) - 1)
        lower_header += metrics
    edge_case_headings = [
        None,
        "",
        " ",
        "2025",
        "Label Capaian",
        "Kabupaten/\nKota",
        "a|b",
        "Kode Sekolah",
        "x`y",
    ]
    top_header, lower_header = (
        [
            rng.choice(edge_case_headings) if rng.random() < noise_rate else cell
            for cell in row
        ]
        for row, noise_rate in ((top_header, 0.02), (lower_header, 0.08))
    )

    def make_data_row() -> Cells:
        ids = rng.choices(
            ["a", "b", " a", _WIDE, _ASTRAL, "", None],
            [8, 8, 1, 1, 1, 1, 1],
            k=id_count,
        )
        values = ["Baik", "Kurang", " Rendah ", "007", " ", 'a,"b"\n', "", None, None]
        return ids + rng.choices(
            values, k=len(lower_header) - id_count + rng.choice([0] * 20 + [-2, 1])
        )

    return tables.sheet(
        top_header, lower_header, *(make_data_row() for _ in range(rng.randrange(12)))
    )


def _random_sheets(rng: Random) -> dict[str, dict[int, Cells]]:
    return {
        name: _random_sheet(rng)
        for name in rng.sample([*_PROVINCES, "COVER", "Cover ", "Nasional"], 6)
    }


def _random_sheet_rows(rng: Random) -> pa.Table:
    malformed_sheets = {
        "cut off": _random_sheet(rng) | {30: ValueError("unexpected end")},
        "banner only": {0: ["Banner"], 1: None},
        "no header": {9: ["a", "b"]},
        "lower row only": {
            7: ["No", "A.1|Label Capaian"],
            8: ["1", "Baik"],
            9: None,
            10: [],
        },
        "top row only": {
            6: [None, "A.1 x"],
            5000: ["1", "Baik"],
            9000: ["1", "Kurang"],
        },
        "blank header": {6: None, 7: [], 8: ["1"]},
    }
    files = [
        tables.sheet_rows(_random_sheets(rng), f"{file_idx}.xlsx")
        for file_idx in range(8)
    ]
    files += [
        tables.sheet_rows(malformed_sheets, "faulty.xlsx"),
        tables.sheet_rows({"cover": {0: ["x"]}}, "cover.xlsx"),
    ]
    return pa.concat_tables(files)


def _random_workbooks(rng: Random) -> pa.Table:
    valid_workbooks = [make_workbook(_random_sheets(rng)) for _ in range(4)]
    corrupt_workbook = make_workbook(
        {
            "lost": None,
            "cut off": rows_xml(_random_sheet(rng)) + "<row",
            "empty": {},
            "01": _random_sheet(rng),
        }
    )
    return tables.workbooks(
        *valid_workbooks,
        valid_workbooks[0],
        corrupt_workbook,
        valid_workbooks[1][:500],
        b"",
        b"not a workbook",
        None,
    )


def _random_csv_text(rng: Random) -> str:
    type_inference_values = {
        "jumlah_murid": [
            "007",
            "+12",
            "-2147483648",
            "2147483648",
            "1e3",
            " 1.5 ",
            "1,5",
        ],
        "nomor_berkas": ["9223372036854775807", "9223372036854775808", ".5", " 4"],
        "tanggal_unduh": ["2024-02-29", "2025-02-29", "2025-3-1"],
        "terverifikasi": ["TRUE", "false", "yes"],
    }
    value_pools = {
        name: [*rng.sample(values, rng.randint(1, 2)), None]
        for name, values in type_inference_values.items()
    }
    header = rng.sample(
        [*FACT_COLUMNS[1:], *type_inference_values, "Provinsi", "a.b", "", "catatan"],
        rng.randint(1, 14),
    )
    header.insert(
        rng.randrange(len(header)), rng.choice(["provinsi"] * 4 + ["provinsi "])
    )
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff", line_end, "\ufeff" + line_end]))
    writer.writerow(header)
    for _ in range(rng.randrange(15)):
        values = _random_fact(rng) | {
            name: rng.choice(pool) for name, pool in value_pools.items()
        }
        record = [*(values.get(name, "other") for name in header), "surplus"]
        writer.writerows(
            [record[: len(header) + rng.choice([0] * 6 + [-1, 1])]]
            * rng.choice([1, 1, 2])
        )
        buffer.write(rng.choice([""] * 9 + [line_end]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _random_csv_drops(rng: Random) -> pa.Table:
    texts = [_random_csv_text(rng) for _ in range(25)]
    drops = tables.csv_drops(
        *texts, *texts[:3], texts[0], None, None, "", "", "\ufeff", "\r\n\n"
    )
    file_names = pa.array(
        rng.choices(
            [f"{name}.csv" for name in ("a", "A", "é/b", "../c", *range(12))],
            k=len(drops),
        )
    )
    timestamps = pa.array(
        rng.choices([timestamp_at_hour(1), timestamp_at_hour(2)], k=len(drops))
    )
    return drops.set_column(1, "file_name", file_names).set_column(
        2, "received_at", timestamps
    )


def make_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    rng = Random(seed)
    string_type = pa.string()
    long_type = pa.int64()
    regions = [
        (province, district) for province in _PROVINCES for district in _DISTRICTS
    ] + [(" UTARA", "Kota Alfa ")]
    register = [(district_id, *region) for district_id, region in enumerate(regions)]
    borders = [(rng.randrange(28), rng.randrange(28)) for _ in range(40)]
    applicable_school_types = [
        ["SD", " smp"],
        ["sd", "SD"],
        None,
        [],
        [None, "SLB"],
        [""],
        ["SMP"],
        ["SD"],
    ]
    catalog = [
        (code, f"{code} Resmi", types)
        for code, types in zip([*_CODES, "F.1"], applicable_school_types, strict=True)
    ]
    catalog += [
        ("G.1", "A.1 Nama", None),
        ("G.2", _EDGE_CASE_VALUES["indikator"][-1], None),
    ]
    return {
        "bronze_capaian": _random_bronze(rng),
        "silver_prior": _random_prior_silver(rng),
        "capaian_revisions": _random_revisions(rng),
        "sheet_rows": _random_sheet_rows(rng),
        "workbooks": _random_workbooks(rng),
        "csv_drops": _random_csv_drops(rng),
        "district_register": tables.table(
            register,
            district_id=long_type,
            provinsi=string_type,
            kabupaten_kota=string_type,
        ),
        "district_borders": tables.table(
            borders + borders[:5], district_id=long_type, neighbor_id=long_type
        ),
        "indicator_catalog": tables.table(
            catalog,
            kode_indikator=string_type,
            indikator=string_type,
            jenis_berlaku=pa.list_(string_type),
        ),
    }
