import sys

from ringlake.cli import main

sys.exit(main())
