import sys

from roadsieve.cli import main

sys.exit(main())
