import sys

from bidlake.cli import main

sys.exit(main())
