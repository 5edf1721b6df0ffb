"""Standard directory layout of the lakehouse."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Builds lakehouse paths under a root directory."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def exchange(self, name: str) -> str:
        """Return the staging path for inbound or outbound files."""
        return f"{self.root}/exchange/{name}"
