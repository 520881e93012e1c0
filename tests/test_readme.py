import re
from pathlib import Path

from ebbline.queries import all_jobs

README = Path(__file__).resolve().parent.parent / "README.md"


def test_readme_examples_run(spark, data_dir, tmp_path):
    replacements = {
        "/data/": f"{tmp_path}/",
        "/incoming/": f"{data_dir}/sf0.001/",
        "1 minute": "1 second",
    }
    code = "\n".join(
        re.findall(
            r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
        )
    )
    for old, new in replacements.items():
        code = code.replace(old, new)
    namespace = {"spark": spark}
    exec(code, namespace)
    try:
        namespace["query"].processAllAvailable()
    finally:
        namespace["query"].stop()
    assert namespace["effect"].moved_rows > 0
    assert not namespace["keeper"].versions.read().isEmpty()


def test_readme_lists_all_builtin_jobs():
    text = README.read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in text] == []
