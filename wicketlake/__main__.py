import sys

from wicketlake.cli import main

sys.exit(main())
