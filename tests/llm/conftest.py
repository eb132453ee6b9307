from tests.conftest import data_root, spark
