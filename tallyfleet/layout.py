"""Directory layout of the fleet's disks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Path conventions for locating node databases, content stores and store executables."""

    # Database path, relative to the node directory.
    database: str = "Ledger/ledger.db"
    # A directory with this name is a content store if it contains at least one of the markers.
    store_name: str = ".ipfs"
    store_markers: tuple[str, ...] = (
        "config",
        "datastore",
        "keystore",
        "blocks",
        "version",
    )
    program_name: str = "ipfs"
    # Number of directory levels to search, starting with the database's directory.
    search_levels: int = 10
    # Number of leading path components that form the mount point of a machine's disk.
    mount_depth: int = 2
    # Paths relative to the mount point, tried in order when the search finds nothing.
    fallback_stores: tuple[str, ...] = ("work/.ipfs", "home/.ipfs")
    fallback_programs: tuple[str, ...] = (
        "usr/local/bin/ipfs",
        "usr/bin/ipfs",
        "bin/ipfs",
    )


FLEET_LAYOUT = Layout()
