from datetime import datetime
from xml.etree import ElementTree

import pytest

from tests.comparing import assert_same_rows
from tests.shops import make_status_entry, make_order_line, order, make_payload, total
from tillroll.catalog import JOBS
from tillroll.cli import main


def test_load_dispatch_apply_and_report(spark, make_shop, state_dir, tmp_path):
    shop_dir = make_shop(
        shop_orders=[order(1, payment_method="terminal")],
        shop_products=[make_order_line(1, 1, "100")],
        shop_totals=[total(1, "ot_shipping", "10")],
        shop_history=[make_status_entry(1, 18, "2024-01-01")],
        printer_payloads=[make_payload(1, {"id": 1, "status": 2, "nodoc": "A/1"})],
        preview_requests=[{"request_id": 1, "order_id": "1"}],
    )
    (tmp_path / "shop.toml").write_text(
        'card_methods = ["terminal"]\nshipping_vat = "8"'
    )
    common_args = f"--state {state_dir} --settings {tmp_path}/shop.toml --run-time 2024-03-01T12:00"
    for command in (
        f"load --source {shop_dir}",
        f"dispatch --allow-reprint --shipping-vat zw --output {tmp_path}/sent",
        f"results --inbox {shop_dir}",
        "compact",
        f"preview --inbox {shop_dir} --output {tmp_path}/preview",
        f"responses --output {tmp_path}/responses",
        f"run daily_takings --source {shop_dir} --output {tmp_path}/takings",
    ):
        main(f"{command} {common_args}".split(), spark)

    sent_df, takings_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("sent", "takings")
    )
    assert_same_rows(sent_df.select("orders_id", "step", "card"), [(1, 1, 133)])
    assert_same_rows(takings_df, [(datetime(2024, 3, 1).date(), 1, 133, 133, 0, 133)])
    assert spark.read.parquet(f"{tmp_path}/preview").first().orders_status == 19
    document = ElementTree.fromstring(
        spark.read.parquet(f"{tmp_path}/responses").first().document
    )
    assert [item.get("vatrate") for item in document.iter("item")] == ["23", "zw"]


def test_job_arguments(spark, small_dir, tmp_path):
    command = (
        f"run top_products --source {small_dir} --set places=2 --output {tmp_path}/top"
    )
    main(command.split(), spark)
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/top").collect()} == {
        1,
        2,
    }


@pytest.mark.parametrize(
    "command",
    [
        "print --state x",
        "run nothing --source x",
        "run gross_lines --source x --set a=1",
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split(), spark)
    assert exc_info.value.code == 2


def test_every_job_is_listed(capsys):
    main(["jobs"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    }
    assert listed_jobs == set(JOBS)
