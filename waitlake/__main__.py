import sys

from waitlake.cli import main

sys.exit(main())
