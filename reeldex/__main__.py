"""Entry point for ``python -m reeldex``."""

from reeldex.cli import main

raise SystemExit(main())
