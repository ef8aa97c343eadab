"""Synthetic source tables in which nearly every value is an edge case.

Values are sampled from small pools, so key collisions, duplicate rows and ties are common. Any column
may be null unless its source table guarantees otherwise.
"""

import random
from datetime import timedelta

from laneledger.operators.feeds import get_feed_names
from laneledger.sources.schemas import GO_LIVE_DATES
from tests.builders import address, at, carrier, make_event, fiscal_week, make_reference

NUMBERS = [
    "12",
    " 7.5 ",
    "+300",
    "-4",
    "0",
    "0.0",
    "2.5",
    "-2.5",
    "0.49",
    "22000",
    "44000",
    "0012",
    "1500.125",
    "",
    " ",
    "N/A",
    "1,250",
    "12 lb",
    "NaN",
    "Infinity",
    "1e3",
    ".5",
    "5.",
    "5d",
    "0x1F",
    "7\n",
    "\t7",
    "٣",
]
TIMES = [
    "2025-03-04T07:30:00",
    "2025-03-04 07:30:00",
    "2025-03-04",
    "2025-03-09T02:30:00",
    "2025-01-01T00:00:00",
    "2024-12-31T23:59:59",
    "2025-12-31T23:59:59",
    "2024-02-29",
    "2025-09-01T05:00:00",
    "1970-01-01",
] * 3 + [
    "2025-02-29",
    "2025-13-01",
    "0000-00-00",
    "2025-03-04T24:00:00",
    "2025-03-04T07:30:60",
    "2025-03-04T07:30",
    "2025-3-4",
    " 2025-03-04",
    "2025-03-04\n",
    "2025-03-04T07:30:00Z",
    "2025-03-04T07:30:00.5",
    "TBD",
    "",
]
SITES = ["Alpha DC", "Beta DC", "Gamma", "Délta 😀", "PRO Shop", "Omega", "Xi", ""]
MISSPELLED_SITES = [
    "ALPHA DC",
    " Alpha DC ",
    "Alpah DC",
    "Beta\xa0DC",
    "Delta 😀",
    "Délta",
    "gama",
    "X",
    "Nowhere at all",
]
STATES = ["AA", "AA", "BB", "CC", "aa", "AA ", "", "ZZ"]
MODES = (
    ["Truckload"] * 3 + ["LTL"] * 3 + ["Intermodal", "Small Package", "truckload", ""]
)
ORDER_LISTS = [
    "100001",
    "100002 / 100003",
    "100003|100004,,100005",
    " 0100001 ",
    "12345",
    "100006 RTN",
    "rtn yard",
    "YARD",
    "shuttle",
    "Overflow",
    "overflow RTN",
    " /|, ",
    "",
    "100007\n",
    "é, z 😀 \uffff",
    "4500012",
]
LANE_FIELDS = [
    [
        "A-B",
        "A-B",
        '"C-D"',
        "A--",
        "-B",
        "-",
        "41",
        "",
        " ",
        '"say ""hi"", ok"',
        "#1-2",
        "é-😀",
    ],
    *[["33.5", "-84.25", " 40 ", '"12.5"', "0", "", "N/A", "1e2"]] * 4,
    ["blue", " Blue", "RED ", "green", "", "blue\t"],
    ["1", "7", "464", "-3", "+5", " 9 ", "2.0", '"1,204"', "", "99999999999"],
    *[["HDS", " HDP ", "hds", "-", "", '""']] * 2,
    *[['"note, ""quoted"""', ""]] * 2,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_row(null_rate: float = 0.08, **pools) -> dict:
        return {
            name: None if rng.random() < null_rate else rng.choice(pool)
            for name, pool in pools.items()
        }

    def sample_struct_array(**pools) -> list[dict] | None:
        if rng.random() < 0.08:
            return None
        return [
            None if rng.random() < 0.1 else sample_row(**pools)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]

    def generate_with_duplicates(count: int, row_factory) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    known_load_ids = [
        "710000000000",
        "007",
        "7",
        "é",
        *(f"7100000{i:05d}" for i in range(1, 150)),
    ]
    load_ids = [*known_load_ids, "7.10000E+11", "999", ""]
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=179.6),
        timedelta(minutes=3),
    ]
    offsets += [timedelta(hours=hours) for hours in (2, 4, 8, 24, 75)]
    start_times = ["2025-03-09T06:00:00"] * 4 + [
        "2025-07-01T00:00:00",
        "2024-01-28T23:00:00",
        "2026-01-31T20:00:00",
    ]
    timestamps = [
        at(start) + first + second
        for start in start_times
        for first in offsets
        for second in offsets
    ]
    timestamps.append(at("1969-12-31T23:59:59.5"))
    dates = [
        "2024-03-04",
        "2024-03-06",
        "2025-02-23",
        "2025-06-30",
        "2025-07-01",
        "2026-02-01",
        "2026-02-02",
    ]
    invoice_numbers = ["I1", "I2", "i1", "", "é", *(f"N{i}" for i in range(60))]
    plant_ids = ["QV11", "QV11", "601", "601", "S9", "L9", "Gamma", "", "-"]

    def generate_load(load_id: str) -> dict:
        return {
            "master_bol_id": load_id,
            "last_updated": rng.choice(timestamps),
            **sample_row(
                master_bol_status=["Delivered"] * 4
                + ["Cancelled", "cancelled", "Booked"],
                load_owner=["Desk 1", "Desk 2", ""],
                comments=["two\nlines", "x" * 5000],
                created_date_timestamp=TIMES,
                pickup_earliest=TIMES,
                pickup_latest=TIMES,
                drop_earliest=TIMES,
                drop_latest=TIMES,
            ),
            "shipments": sample_struct_array(
                shipment_id=["S1", "S2"],
                shipment_type=["Regular"],
                actual_weight=NUMBERS[:13] + NUMBERS,
                planned_weight=NUMBERS,
                ordered_weight=NUMBERS,
                delivered_weight=NUMBERS,
            ),
            "carriers": sample_struct_array(
                carrier_type=["Responsible"] * 6 + ["responsible", "Quoted"],
                carrier_name=["Acme", "ACME"],
                scac=["AAAA", "BBBB", ""],
                carrier_mode=MODES,
                distance=NUMBERS[:3] * 9 + NUMBERS,
                service_days=[
                    *NUMBERS,
                    "2147483647.4",
                    "2147483647.5",
                    "2.4999999999999999999",
                ],
            ),
            "packages": sample_struct_array(
                actual_weight=NUMBERS,
                planned_weight=NUMBERS,
                width_in=NUMBERS,
                length_in=NUMBERS,
                height_in=NUMBERS,
            ),
            "activities": sample_struct_array(
                activity_type=["Call", "Mail"],
                activity_status=["Open", "Done"],
                create_date=TIMES,
            ),
        }

    def generate_address() -> dict:
        degrees = [
            "33615196",
            "84367485",
            "0",
            "90000000",
            "90000001",
            "180000001",
            "-5",
            "N/A",
        ]
        return sample_row(0, master_bol_id=load_ids) | sample_row(
            shipment_addr_type=["shipper", "consignee"] * 4 + ["billto", "Shipper"],
            location_code=["L1", "L1", "L2", "L2", "V1", "l1", ""],
            site_name=SITES[:2] * 4 + SITES + MISSPELLED_SITES + ["Paper Co"],
            address_1=["1 Main St"],
            city=[
                "St Orlen",
                "EAST ST ORLEN",
                "veskamoor",
                "Ves\N{KELVIN SIGN}amoor",
                "Elsewhere",
            ],
            state_province=STATES,
            postal_code=["01000", "01000-1234", "1000", "01000-", "01000\n"],
            lat_degrees=degrees,
            lat_direction=["N", "S", "s"],
            long_degrees=degrees,
            long_direction=["W", "E", "w"],
            addr_type=["DC", "Vendor"],
        )

    def generate_reference() -> dict:
        values_by_type = {
            "BOL": [
                "LH400000001",
                "IB40000000",
                "IB400000012",
                "IB9",
                "STO1\n77",
                "xLH400000070",
                "STOIB",
                "lh1",
                "",
            ],
            "PO Number": ORDER_LISTS,
            "Spot Quote Carrier": [
                "true",
                " TRUE ",
                "y",
                "1",
                "false",
                "Acme",
                "true\n",
                "",
            ],
        }
        reference_type = rng.choice(
            [*values_by_type] * 4
            + ["PRO", "SAP BOL", "Order Number", "Load Number", "bol", None]
        )
        return {
            "reference_type": reference_type,
            **sample_row(
                0,
                master_bol_id=load_ids,
                ref_level=["load", "load", "load", "shipment", "Load"],
            ),
            **sample_row(
                reference_info=values_by_type.get(
                    reference_type, ["A00012", "b", "", "\uffff", "😀"]
                )
            ),
        }

    def generate_event() -> dict:
        required_fields = sample_row(
            0,
            event_id=[*map(str, range(400)), "3.2E+11", ""],
            master_bol_id=load_ids + load_ids[:1] * 70,
            last_updated=timestamps,
        )
        return required_fields | sample_row(
            detail_code=["AA", "X3", "AF", "AB", "X1", "CD"] * 2
            + ["X6"] * 5
            + ["AG", "x6", "af", ""],
            create_date=timestamps[:3],
            appointment_date=timestamps[:3],
            actual_date=timestamps,
            status_reason=['snow, "heavy"', "two\r\nlines", " ", ""],
            status_reason_code=["NS", "NS", "ns", ""],
        )

    def generate_price_sheet() -> list[dict]:
        header = sample_row(0, master_bol_id=load_ids) | sample_row(
            invoice_queue=["Paid", "Audit"],
            reason_code=["R1", "R2"],
            invoice_number=invoice_numbers,
            invoice_date=TIMES,
            invoice_weight=NUMBERS,
            total_amount=NUMBERS[:3] * 9 + NUMBERS,
            settlement_total=[*NUMBERS, "100", "100.00005", "100000000000000"],
        )
        charge_types = [
            "LINE_HAUL",
            "ITEM",
            "FUEL",
            "ACCESSORIAL_FUEL",
            "ACCESSORIAL",
            "DISCOUNT",
            "DEFICIT",
            "fuel",
        ]
        descriptions = [
            "Linehaul fuel",
            "fak",
            "FA\N{KELVIN SIGN}",
            "YARD pull",
            "Other",
            "",
        ]
        return [
            header
            | sample_row(
                extract_date=TIMES,
                charge_type=charge_types,
                charge_description=descriptions,
                charge_amount=NUMBERS,
            )
            for _ in range(rng.randint(1, 3))
        ]

    def generate_freight_bill() -> dict:
        sites = SITES[:3] * 9 + SITES + MISSPELLED_SITES
        zips = ["01000"] * 8 + ["01000-1234", "02000", "1000", "-"]
        feed = rng.choice(
            [*get_feed_names(), *get_feed_names(), "sto_manual_2025", "other"]
        )
        year = int(feed[-4:]) if feed[-1].isdigit() else 2025
        return {"feed": feed} | sample_row(
            0.04,
            bol=[
                *(f"B{i}" for i in range(120)),
                "B1 Cancelled",
                "cancel-B2",
                "CANCELLED",
                "",
            ],
            po_number=ORDER_LISTS,
            pro_number=["P1", "P1", "P1bd"],
            bu=["HDS", "HDP"] * 4 + ["hds"],
            ship_year=[year] * 8 + [2023, 2024, 2025],
            ship_week=[1, 2, 3, 4, 5, 6, 7, 9, 13, 14, 53, 0, 54],
            ship_period=["FEB", "FEB", "MAR", "APR", "JAN", "Feb", ""],
            create_date=dates,
            origin_name=sites,
            origin_zip=zips,
            dest_name=sites,
            dest_zip=zips,
            origin_cc=["007", " 7 ", 'a "b", c\nd', "\\"],
            scac=["AAAA", "AAAA", "ACXM", "NRLG", "CCGY", "XBDX", "acxm"],
            carrier_mode=MODES,
            gl_account_match=["Transfer", "Transfer", "Shuttle", "transfer"],
            invoice_match=["No Match", "No Match", "Match", "no match"],
            settlement_total=["100", "100", "100.005", "0", "-50.5", "2500", "0.0001"],
            invoice_number=invoice_numbers[:40] + [f"F{i}" for i in range(300)],
            invoice_date=dates,
            invoice_gl=["5000", "6000", "é", ""],
        )

    def generate_lane_volume() -> dict:
        feed, mode = rng.choice(
            [("lh_delivery", "LH"), ("sto_shipment", "STO")] * 5
            + [("lh_delivery", "STO"), ("other", "LH")]
        )
        fiscal_fields = fiscal_week(
            rng.choice([2024, 2025]), rng.choice([1, 2, 3, 5, 9, 13, 14])
        )
        measures = [
            "0",
            "0.00005",
            "-0.00005",
            "10",
            "-9999.9999",
            "9999.9999",
            "10000",
            "50000",
            "123456.789012",
        ]
        inconsistent_fields = sample_row(fiscal_half=[2]) if rng.random() < 0.05 else {}
        return {
            "feed": feed,
            "mode_group": mode,
            **fiscal_fields,
            **inconsistent_fields,
        } | sample_row(
            origin_plant_id=plant_ids,
            dest_plant_id=plant_ids,
            cube_ft=measures,
            cogs=measures,
            weight_lb=measures,
        )

    def generate_csv_line() -> str:
        fields = [rng.choice(pool) for pool in LANE_FIELDS]
        return ",".join(fields[: rng.choice([9] * 8 + [0, 1, 3, 5, 11])]) + rng.choice(
            ["", "\r"]
        )

    dc_names = [
        "QV11-Town",
        "PRO601-Town",
        "Gamma",
        "A-B-C",
        "PRO7",
        "pro8-Town",
        "-Town",
        None,
    ]
    facilities = [
        {"site_name": site, "zip_5": "01000", "dc_name": dc_name, "loc_code": f"L{i}"}
        | sample_row(
            0.2,
            market=["East"],
            plant_id=["QV11", "qv11", "601"],
            bus_org=["HDS"],
            xd_flag=["Y", "N"],
        )
        | sample_row(0.2, dc_report=["D1", "D2"], cc_report=["C1"])
        for i, (site, dc_name) in enumerate(zip(SITES, dc_names), start=1)
    ]
    facilities += [
        facilities[0],
        {},
        facilities[1]
        | {"zip_5": "02000", "market": "No Mrkt", "cc_report": None, "dc_report": None},
        facilities[1] | {"zip_5": None, "market": None},
        facilities[2] | {"sto_transactional_id": "S9", "lh_transactional_id": "L9"},
    ]
    tables = {
        "loads": [generate_load(load_id) for load_id in known_load_ids],
        "load_addresses": generate_with_duplicates(560, generate_address),
        "load_references": generate_with_duplicates(1500, generate_reference),
        "status_events": generate_with_duplicates(3000, generate_event),
        "price_charges": [
            charge
            for sheet in generate_with_duplicates(350, generate_price_sheet)
            for charge in sheet
        ],
        "freight_bills": generate_with_duplicates(3000, generate_freight_bill),
        "lane_volumes": generate_with_duplicates(2000, generate_lane_volume),
        "lane_file_lines": [
            {
                "file_id": file_id,
                "line_no": line_no,
                "line_text": "\ufeffLANE,1,2" if line_no == 1 else generate_csv_line(),
            }
            for file_id in range(3)
            for line_no in range(1, 120)
        ],
        "facilities": facilities,
        "state_regions": [
            {
                "state_code": "AA",
                "region_name": "North",
                "rp_region": "N1",
                "rp_div": "East",
            },
            {
                "state_code": "BB",
                "region_name": "North",
                "rp_region": "N1",
                "rp_div": "East",
            },
            {"state_code": "CC", "rp_div": "East"},
        ],
        "lane_rollouts": generate_with_duplicates(
            40,
            lambda: sample_row(
                ship_dc=plant_ids,
                dest_dc=plant_ids,
                **dict.fromkeys(GO_LIVE_DATES[2:4], dates),
            ),
        ),
    }

    # The analyses need loads with many valid fields at once, which random sampling rarely produces.
    for load_id in map(str, range(800, 860)):
        carrier_fields = sample_row(
            carrier_mode=["Truckload", "LTL"],
            scac=["AAAA", "BBBB"],
            distance=NUMBERS[:5],
        )
        shipments = [sample_row(actual_weight=["22000", "0.1", "21999.9", "0"])]
        tables["loads"].append(
            generate_load(load_id)
            | {"carriers": [carrier(**carrier_fields)], "shipments": shipments}
        )
        for side in ("shipper", "consignee"):
            tables["load_addresses"].append(
                address(
                    load_id,
                    side,
                    **sample_row(location_code=[side], state_province=["AA"]),
                )
            )
        tables["load_references"].append(
            make_reference(load_id, "Spot Quote Carrier", rng.choice(["On", "Acme"]))
        )
        tables["status_events"].append(
            make_event(load_id, "AF", rng.choice(timestamps))
        )
        tables["price_charges"] += [
            charge | {"master_bol_id": load_id} for charge in generate_price_sheet()
        ]
    return tables
