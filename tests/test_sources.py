import os

from txscreen.operators import parse
from txscreen.sources.text import read_export_files


def test_export_files_as_numbered_lines(spark, scratch):
    # Made-up export files: a header, CRLF line ends, a blank line, a trailer.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "payments_20250301.txt"), "wb") as f:
        f.write(
            b"tx_dt;from_party_id;from_party_name;to_party_id;to_party_name\r\n"
            b"2025-03-01T10:00:00Z;01;Ana;02;Bo\r\n"
            b"\r\n"
            b"2025-03-01T11:00:00Z;03;Cy;04;Di\r\n"
            b"-- end of export --\r\n"
        )
    with open(os.path.join(folder, "payments_20250302.txt"), "wb") as f:
        f.write(b"2025-03-02T09:00:00Z;05;Ed;06;Fay\n2025-03-02T09:30:00Z;05;Ed;06;Fay")
    lines = read_export_files(spark, folder)
    got = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"] for r in lines.collect()}
    assert got == {
        ("payments_20250301.txt", 1): "tx_dt;from_party_id;from_party_name;to_party_id;to_party_name\r",
        ("payments_20250301.txt", 2): "2025-03-01T10:00:00Z;01;Ana;02;Bo\r",
        ("payments_20250301.txt", 3): "\r",
        ("payments_20250301.txt", 4): "2025-03-01T11:00:00Z;03;Cy;04;Di\r",
        ("payments_20250301.txt", 5): "-- end of export --\r",
        ("payments_20250302.txt", 1): "2025-03-02T09:00:00Z;05;Ed;06;Fay",
        ("payments_20250302.txt", 2): "2025-03-02T09:30:00Z;05;Ed;06;Fay",
    }
    valid = {(os.path.basename(r["origin"]), r["position"]) for r in parse.parse_file_lines(lines).collect()}
    assert valid == {
        ("payments_20250301.txt", 2),
        ("payments_20250301.txt", 4),
        ("payments_20250302.txt", 1),
        ("payments_20250302.txt", 2),
    }
