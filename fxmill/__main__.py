import sys

from fxmill.cli import main

sys.exit(main())
