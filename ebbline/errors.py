"""Exceptions raised by the library."""


class RetentionError(Exception):
    """Raised when a rule, table or hook cannot be used as requested. No data has been modified.

    ``code`` is a short, stable error code such as ``SOURCE_MISSING``. It prefixes the message, so it
    also follows ``FAILED - `` in the status of a policy that failed with this error.
    """

    def __init__(self, code: str, detail: str):
        super().__init__(code, detail)
        self.code = code
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.code}: {self.detail}"
