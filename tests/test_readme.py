"""Test that the README examples run as written."""

import re
from pathlib import Path

from tests.worked_example import EXPECTED_RESULTS, ExampleMonth, write_month_files


def test_python_examples_run(spark, data_root, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    folders = {
        "data": data_root / "sf0.001",
        "uploads": write_month_files(
            ExampleMonth(), tmp_path / "uploads/empresa_id=7/ciclo=2026-03"
        ),
        "live-audit": tmp_path / "live-audit",
    }
    for name, folder in folders.items():
        code = code.replace(f'"{name}', f'"{folder}')
    namespace = {}
    exec(code, namespace)
    assert not namespace["audit"].results.isEmpty()
    assert namespace["job"].results.read().count() == len(EXPECTED_RESULTS)
