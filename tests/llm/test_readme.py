import os
import re
from importlib.resources import files


def test_readme_examples_run(spark, data_dir, tmp_path):
    readme = files("ebbline.llm").joinpath("README.md").read_text(encoding="utf-8")
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    local_paths = {
        "data": tmp_path,
        "incoming": data_dir / "sf0.001",
        "tokenizers": os.environ["TOKENIZER_DIR"],
    }
    namespace = {"spark": spark}
    exec(
        re.sub(r'"/(\w+)/', lambda match: f'"{local_paths[match[1]]}/', code), namespace
    )
    assert all(
        namespace[name].count()
        for name in ("wanted", "leaks", "groups", "some", "headers", "conversations")
    )
