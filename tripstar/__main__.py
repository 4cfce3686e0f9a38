"""CLI entry point for ``python -m tripstar``."""

from tripstar.cli import main

raise SystemExit(main())
